-- Every order line with its delivery flags.
SELECT po_id, store_id, sku_id, ordered_qty, shipped_qty, promised_date, delivered_date,
       ((delivered_date <= promised_date) IS TRUE)::INTEGER AS on_time,
       ((shipped_qty >= ordered_qty) IS TRUE)::INTEGER AS in_full,
       least(on_time, in_full) AS otif_flag
FROM fact_poshipments_raw
