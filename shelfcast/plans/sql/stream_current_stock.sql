-- The newest usable snapshot of each series.
SELECT store_id, sku_id, as_of_date, on_hand, on_order, on_hand <= 0 AS out_of_stock
FROM fact_inventory_raw
WHERE as_of_date IS NOT NULL AND store_id IS NOT NULL AND sku_id IS NOT NULL AND on_hand IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY store_id, sku_id ORDER BY as_of_date DESC, loaded_at DESC, on_hand DESC, on_order DESC NULLS LAST
) = 1
