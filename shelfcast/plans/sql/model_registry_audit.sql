-- Every series with features or registry entries, and how its model stands.
-- uses: series_history
WITH entries AS (
    SELECT store_id, sku_id, count(*) AS n, count(model_uri) AS n_models,
           max(updated_at) FILTER (model_uri IS NOT NULL) AS trained_at
    FROM model_registry
    GROUP BY ALL
)
SELECT coalesce(h.store_id, e.store_id) AS store_id, coalesce(h.sku_id, e.sku_id) AS sku_id,
       coalesce(n_rows, 0) AS n_rows, coalesce(n, 0) AS n_entries, h.trainable IS TRUE AS trainable, trained_at,
       CASE WHEN h.trainable IS NOT TRUE AND n > 0 THEN 'orphan'
            WHEN h.trainable IS NOT TRUE THEN 'too_short'
            WHEN coalesce(n_models, 0) = 0 THEN 'missing'
            WHEN trained_at IS NULL OR trained_at < TIMESTAMP '2025-01-01' THEN 'stale'
            ELSE 'fresh' END AS status
FROM series_history h
FULL JOIN entries e ON h.store_id IS NOT DISTINCT FROM e.store_id AND h.sku_id IS NOT DISTINCT FROM e.sku_id
