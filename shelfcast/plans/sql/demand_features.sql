-- Row lags and the trailing mean over selling days, each repeated per inventory position row.
-- uses: sales_daily, inventory_position
SELECT d, store_id, sku_id, qty,
       lag(qty) OVER series AS qty_lag1,
       lag(qty, 7) OVER series AS qty_lag7,
       avg(qty) OVER (series ROWS 6 PRECEDING) AS qty_avg7,
       dow, is_holiday, promo_active IS TRUE AS promo_active
FROM (
    SELECT *, row_number() OVER () AS row_id
    FROM sales_daily
    JOIN dim_date USING (d)
    LEFT JOIN inventory_position USING (d, store_id, sku_id)
)
WINDOW series AS (PARTITION BY store_id, sku_id ORDER BY d, row_id)
QUALIFY qty IS NOT NULL
