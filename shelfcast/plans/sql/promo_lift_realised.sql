-- Mean units during each promotion against the unpromoted days of the four weeks before.
-- uses: sales_daily, promoted_days
WITH promotions AS (
    SELECT store_id, sku_id, start_date, end_date, max(lift_factor) AS planned_lift
    FROM fact_promo_raw
    WHERE store_id IS NOT NULL AND sku_id IS NOT NULL
      AND EXISTS (SELECT 1 FROM dim_date WHERE d BETWEEN start_date AND end_date)
    GROUP BY ALL
)
SELECT store_id, sku_id, start_date, end_date, planned_lift,
       avg(coalesce(qty, 0)) FILTER (d >= start_date) AS promo_qty,
       avg(coalesce(qty, 0)) FILTER (d < start_date AND promoted IS NULL) AS base_qty,
       CASE WHEN base_qty > 0 THEN promo_qty / base_qty END AS realised_lift
FROM promotions
JOIN dim_date ON d BETWEEN start_date - 28 AND end_date
LEFT JOIN sales_daily USING (d, store_id, sku_id)
LEFT JOIN promoted_days USING (d, store_id, sku_id)
GROUP BY store_id, sku_id, start_date, end_date, planned_lift
