-- Errors of the baseline per store and month.
-- uses: forecast_baseline
SELECT store_id, date_trunc('month', d)::DATE AS month, count(*) AS n_rows,
       avg(abs(forecast - qty)) AS mae, sqrt(avg((forecast - qty) ** 2)) AS rmse,
       sum(abs(forecast - qty)) / nullif(sum(abs(qty)), 0) AS wape,
       CASE WHEN sum(qty) > 0 THEN sum(forecast) / sum(qty) END AS forecast_ratio
FROM forecast_baseline
WHERE forecast IS NOT NULL
GROUP BY ALL
