-- Feature rows per series, and whether they suffice for a model.
-- uses: demand_features
SELECT store_id, sku_id, count(*) AS n_rows,
       store_id IS NOT NULL AND sku_id IS NOT NULL AND count(*) >= 60 AS trainable
FROM demand_features
GROUP BY store_id, sku_id
