-- Exponential smoothing of each series, step by step, with the weight that erred least.
-- uses: demand_features_dense
WITH series AS (
    SELECT store_id, sku_id, count(*) AS n_days, list({'level': qty::DOUBLE, 'sse': 0::DOUBLE} ORDER BY d) AS days
    FROM demand_features_dense
    GROUP BY ALL
),
fits AS (
    SELECT store_id, sku_id, n_days, alpha,
           list_reduce(days, lambda so_far, today: {
               'level': so_far.level + alpha * (today.level - so_far.level),
               'sse': so_far.sse + (today.level - so_far.level) ** 2
           }) AS fit
    FROM series, unnest([0.05, 0.1, 0.2, 0.3, 0.5]::DOUBLE[]) AS weights (alpha)
),
best AS (SELECT * FROM fits QUALIFY fit.sse <= min(fit.sse) OVER (PARTITION BY store_id, sku_id) * (1 + 1e-9))
SELECT store_id, sku_id, n_days, alpha, fit.sse AS sse,
       CASE WHEN fit.level < 0.000001 THEN 0 ELSE fit.level END AS forecast
FROM best
QUALIFY alpha = min(alpha) OVER (PARTITION BY store_id, sku_id)
