-- Anomaly scores and cover side by side.
-- uses: anomaly_zscore, days_of_cover, promoted_days
SELECT d, store_id, sku_id, region, sku_name, qty, forecast, z, on_hand, on_order, cover_days, risk,
       promoted IS NOT NULL AS promo_active
FROM (SELECT * FROM anomaly_zscore FULL JOIN days_of_cover USING (d, store_id, sku_id))
LEFT JOIN promoted_days USING (d, store_id, sku_id)
LEFT JOIN dim_store USING (store_id)
LEFT JOIN dim_sku USING (sku_id)
