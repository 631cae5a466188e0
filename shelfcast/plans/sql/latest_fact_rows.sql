-- The twenty newest rows of each fact table.
SELECT table_name,
       (row_number() OVER (
           PARTITION BY table_name
           ORDER BY sort_time DESC NULLS LAST, store_id NULLS FIRST, sku_id NULLS FIRST, amount NULLS FIRST
       ))::INTEGER AS place,
       sort_time, store_id, sku_id, amount
FROM (
    SELECT 'fact_sales_raw' AS table_name, txn_ts AS sort_time, store_id, sku_id, qty AS amount FROM fact_sales_raw
    UNION ALL SELECT 'fact_inventory_raw', as_of_date, store_id, sku_id, on_hand FROM fact_inventory_raw
    UNION ALL SELECT 'fact_poshipments_raw', promised_date, store_id, sku_id, ordered_qty FROM fact_poshipments_raw
    UNION ALL SELECT 'fact_promo_raw', start_date, store_id, sku_id, lift_factor FROM fact_promo_raw
)
QUALIFY place <= 20
