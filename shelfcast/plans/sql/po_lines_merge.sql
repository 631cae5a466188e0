-- The current state of each order line.
SELECT *, min(loaded_at) OVER line AS first_loaded_at
FROM fact_poshipments_raw
WHERE po_id IS NOT NULL AND store_id IS NOT NULL AND sku_id IS NOT NULL
WINDOW line AS (PARTITION BY po_id, store_id, sku_id)
QUALIFY row_number() OVER (
    line ORDER BY loaded_at DESC, delivered_date DESC NULLS LAST, shipped_qty DESC NULLS LAST,
                  shipped_date DESC NULLS LAST, promised_date DESC NULLS LAST, ordered_qty DESC NULLS LAST
) = 1
