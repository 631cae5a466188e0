-- Each trainable series, and whether its model is missing, overtaken by newer sales or current.
-- uses: series_history
WITH trained AS (
    SELECT store_id, sku_id, max(updated_at) FILTER (model_uri IS NOT NULL) AS trained_at
    FROM series_history LEFT JOIN model_registry USING (store_id, sku_id)
    WHERE trainable
    GROUP BY ALL
)
SELECT *,
       CASE WHEN trained_at IS NULL THEN 'new'
            WHEN EXISTS (
                SELECT 1 FROM fact_sales_raw s
                WHERE s.store_id = trained.store_id AND s.sku_id = trained.sku_id AND s.loaded_at > trained_at
            ) THEN 'changed'
            ELSE 'current' END AS state
FROM trained
