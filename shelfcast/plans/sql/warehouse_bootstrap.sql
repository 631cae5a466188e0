-- What a freshly loaded warehouse holds.
SELECT 'dim_date' AS table_name, 'silver' AS layer, count(*) AS row_count, min(d) AS first_day, max(d) AS last_day
FROM dim_date
UNION ALL SELECT 'dim_store', 'silver', count(*), NULL, NULL FROM dim_store
UNION ALL SELECT 'dim_sku', 'silver', count(*), NULL, NULL FROM dim_sku
UNION ALL SELECT 'fact_sales_raw', 'bronze', count(*), NULL, NULL FROM fact_sales_raw
UNION ALL SELECT 'fact_inventory_raw', 'bronze', count(*), NULL, NULL FROM fact_inventory_raw
UNION ALL SELECT 'fact_poshipments_raw', 'bronze', count(*), NULL, NULL FROM fact_poshipments_raw
UNION ALL SELECT 'fact_promo_raw', 'bronze', count(*), NULL, NULL FROM fact_promo_raw
UNION ALL SELECT 'data_tests', 'meta', 0, NULL, NULL
UNION ALL SELECT 'model_registry', 'ml', 0, NULL, NULL
