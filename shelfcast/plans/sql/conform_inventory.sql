-- The last loaded snapshot of each day and known series.
SELECT d, store_id, sku_id, on_hand, on_order, count(*) OVER same_day AS n_snapshots
FROM (
    SELECT as_of_date AS d, trim(store_id, ' ') AS store_id, trim(sku_id, ' ') AS sku_id, on_hand, on_order, loaded_at
    FROM fact_inventory_raw
)
SEMI JOIN dim_store USING (store_id)
SEMI JOIN dim_sku USING (sku_id)
WHERE d IS NOT NULL AND on_hand IS NOT NULL
WINDOW same_day AS (PARTITION BY d, store_id, sku_id)
QUALIFY row_number() OVER (same_day ORDER BY loaded_at DESC, on_hand DESC, on_order DESC NULLS LAST) = 1
