-- Lags and a mean over earlier selling days only.
-- uses: selling_days, promoted_days
SELECT d, store_id, sku_id, qty,
       lag(qty) OVER series AS qty_lag1,
       lag(qty, 7) OVER series AS qty_lag7,
       avg(qty) OVER (series ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS qty_prior7,
       dow, is_holiday, promoted IS NOT NULL AS promo_active
FROM selling_days
JOIN dim_date USING (d)
LEFT JOIN promoted_days USING (d, store_id, sku_id)
WINDOW series AS (PARTITION BY store_id, sku_id ORDER BY d)
