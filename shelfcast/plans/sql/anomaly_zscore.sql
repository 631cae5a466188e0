-- Each selling day's residual in standard deviations of the 28 before.
-- uses: forecast_baseline
SELECT d, store_id, sku_id, qty, forecast,
       CASE WHEN spread >= 0.000001 THEN (qty - forecast) / spread END AS z,
       (abs(round(z, 6)) > 3) IS TRUE AS is_anomaly
FROM (
    SELECT *, stddev_samp(qty - forecast) OVER (
        PARTITION BY store_id, sku_id ORDER BY d ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING
    ) AS spread
    FROM forecast_baseline
)
