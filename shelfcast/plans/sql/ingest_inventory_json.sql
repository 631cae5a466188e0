-- The staged stock snapshots that parse, typed.
-- uses: staged_json_objects
SELECT file_name, line_no, TRY_CAST(doc ->> 'as_of_date' AS DATE) AS as_of_date,
       nullif(trim(doc ->> 'store_id', ' '), '') AS store_id, nullif(trim(doc ->> 'sku_id', ' '), '') AS sku_id,
       TRY_CAST(doc ->> 'on_hand' AS DECIMAL(12,3)) AS on_hand,
       TRY_CAST(doc ->> 'on_order' AS DECIMAL(12,3)) AS on_order
FROM staged_json_objects
WHERE kind = 'inventory' AND good
