-- The rows that break each rule of the data model.
-- uses: promo_days
WITH facts AS (
    SELECT 'fact_sales_raw' AS fact, store_id, sku_id FROM fact_sales_raw
    UNION ALL SELECT 'fact_inventory_raw', store_id, sku_id FROM fact_inventory_raw
    UNION ALL SELECT 'fact_poshipments_raw', store_id, sku_id FROM fact_poshipments_raw
    UNION ALL SELECT 'fact_promo_raw', store_id, sku_id FROM fact_promo_raw
),
names (name) AS (VALUES ('fact_sales_raw'), ('fact_inventory_raw'), ('fact_poshipments_raw'), ('fact_promo_raw')),
results (table_name, rule, severity, failed_rows) AS (
    SELECT 'dim_sku', 'price_covers_cost', 'WARNING', count(*) FROM dim_sku WHERE unit_price < unit_cost
    UNION ALL SELECT 'fact_sales_raw', 'time_filled', 'ERROR', count(*) FROM fact_sales_raw WHERE txn_ts IS NULL
    UNION ALL SELECT 'fact_sales_raw', 'quantity_not_negative', 'WARNING', count(*) FROM fact_sales_raw WHERE qty < 0
    UNION ALL SELECT 'fact_inventory_raw', 'day_filled', 'ERROR', count(*)
              FROM fact_inventory_raw WHERE as_of_date IS NULL
    UNION ALL SELECT 'fact_inventory_raw', 'quantity_not_negative', 'WARNING', count(*)
              FROM fact_inventory_raw WHERE least(on_hand, on_order) < 0
    UNION ALL SELECT 'fact_poshipments_raw', 'dates_in_order', 'ERROR', count(*)
              FROM fact_poshipments_raw WHERE delivered_date < shipped_date
    UNION ALL SELECT 'fact_poshipments_raw', 'quantity_not_negative', 'WARNING', count(*)
              FROM fact_poshipments_raw WHERE least(ordered_qty, shipped_qty) < 0
    UNION ALL SELECT 'fact_promo_raw', 'dates_in_order', 'ERROR', count(*)
              FROM fact_promo_raw WHERE end_date < start_date
    UNION ALL SELECT 'fact_promo_raw', 'no_overlap', 'WARNING', count(*) FROM (
        SELECT 1 FROM promo_days WHERE store_id || sku_id IS NOT NULL GROUP BY d, store_id, sku_id HAVING count(*) > 1
    )
    UNION ALL SELECT 'dim_store', 'key_unique', 'ERROR', count(*)
              FROM (FROM dim_store QUALIFY count(store_id) OVER (PARTITION BY store_id) <> 1)
    UNION ALL SELECT 'dim_sku', 'key_unique', 'ERROR', count(*)
              FROM (FROM dim_sku QUALIFY count(sku_id) OVER (PARTITION BY sku_id) <> 1)
    UNION ALL SELECT 'dim_date', 'key_unique', 'ERROR', count(*)
              FROM (FROM dim_date QUALIFY count(d) OVER (PARTITION BY d) <> 1)
    UNION ALL SELECT name, 'store_id_known', 'ERROR',
                     (SELECT count(store_id) FROM facts ANTI JOIN dim_store USING (store_id) WHERE fact = name)
              FROM names
    UNION ALL SELECT name, 'sku_id_known', 'ERROR',
                     (SELECT count(sku_id) FROM facts ANTI JOIN dim_sku USING (sku_id) WHERE fact = name)
              FROM names
)
SELECT *, failed_rows = 0 AS passed FROM results
