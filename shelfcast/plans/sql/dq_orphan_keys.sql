-- The ids in the facts that their dimension lacks.
WITH facts AS (
    SELECT 'fact_sales_raw' AS table_name, store_id, sku_id, loaded_at FROM fact_sales_raw
    UNION ALL SELECT 'fact_inventory_raw', store_id, sku_id, loaded_at FROM fact_inventory_raw
    UNION ALL SELECT 'fact_poshipments_raw', store_id, sku_id, loaded_at FROM fact_poshipments_raw
    UNION ALL SELECT 'fact_promo_raw', store_id, sku_id, loaded_at FROM fact_promo_raw
),
orphans AS (
    SELECT table_name, 'store_id' AS column_name, store_id AS bad_id, loaded_at
    FROM facts ANTI JOIN dim_store USING (store_id)
    UNION ALL SELECT table_name, 'sku_id', sku_id, loaded_at FROM facts ANTI JOIN dim_sku USING (sku_id)
),
known AS (SELECT 'store_id' AS kind, store_id AS id FROM dim_store UNION ALL SELECT 'sku_id', sku_id FROM dim_sku)
SELECT table_name, column_name, bad_id, count(*) AS n_rows, min(loaded_at) AS first_loaded_at,
       (SELECT min(id) FROM known
        WHERE kind = column_name AND upper(trim(id, ' ')) = upper(trim(bad_id, ' '))) AS likely_id
FROM orphans
GROUP BY table_name, column_name, bad_id
