-- The alerts that stand once all till lines have come.
-- uses: anomaly_zscore
SELECT d, store_id, sku_id, qty, forecast, z FROM anomaly_zscore WHERE is_anomaly
