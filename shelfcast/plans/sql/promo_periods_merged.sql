-- Runs of consecutive promoted days, with the promotions in them.
WITH days AS (
    SELECT store_id, sku_id, d, promo_no,
           count(*) OVER (PARTITION BY store_id, sku_id, d) AS running,
           d - (dense_rank() OVER (PARTITION BY store_id, sku_id ORDER BY d))::INTEGER AS run
    FROM (SELECT *, row_number() OVER () AS promo_no FROM fact_promo_raw)
    JOIN dim_date ON d BETWEEN start_date AND end_date
    WHERE store_id IS NOT NULL AND sku_id IS NOT NULL
)
SELECT store_id, sku_id, min(d) AS first_day, max(d) AS last_day,
       count(DISTINCT promo_no) AS n_promos, max(running) AS max_overlap
FROM days
GROUP BY store_id, sku_id, run
