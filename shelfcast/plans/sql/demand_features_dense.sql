-- Every calendar day from a series' first sale on, with lags that count days.
-- uses: sales_daily, promoted_days
WITH starts AS (
    SELECT store_id, sku_id, min(d) AS first_day
    FROM sales_daily SEMI JOIN dim_date USING (d)
    WHERE store_id IS NOT NULL AND sku_id IS NOT NULL
    GROUP BY ALL
),
days AS (
    SELECT d, store_id, sku_id, coalesce(qty, 0) AS qty, dow, is_holiday, promoted IS NOT NULL AS promo_active
    FROM starts
    JOIN dim_date ON d >= first_day
    LEFT JOIN sales_daily USING (d, store_id, sku_id)
    LEFT JOIN promoted_days USING (d, store_id, sku_id)
)
SELECT d, store_id, sku_id, qty,
       max(qty) OVER (series RANGE BETWEEN INTERVAL 1 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING) AS qty_lag1,
       max(qty) OVER (series RANGE BETWEEN INTERVAL 7 DAY PRECEDING AND INTERVAL 7 DAY PRECEDING) AS qty_lag7,
       avg(qty) OVER (series RANGE BETWEEN INTERVAL 7 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING) AS qty_prior7,
       dow, is_holiday, promo_active
FROM days
WINDOW series AS (PARTITION BY store_id, sku_id ORDER BY d)
