-- The items of the staged orders that parse in every part.
-- uses: staged_json_objects
WITH orders AS (SELECT file_name, line_no, doc AS head FROM staged_json_objects WHERE kind = 'po' AND good),
items AS (
    SELECT *
    FROM staged_json_objects WHERE kind = 'po_item' QUALIFY bool_and(good) OVER (PARTITION BY file_name, line_no)
)
SELECT file_name, line_no, item_no,
       nullif(trim(head ->> 'po_id', ' '), '') AS po_id,
       nullif(trim(head ->> 'store_id', ' '), '') AS store_id,
       nullif(trim(doc ->> 'sku_id', ' '), '') AS sku_id,
       TRY_CAST(doc ->> 'ordered_qty' AS DECIMAL(12,3)) AS ordered_qty,
       TRY_CAST(head ->> 'promised_date' AS DATE) AS promised_date,
       TRY_CAST(doc ->> 'shipped_qty' AS DECIMAL(12,3)) AS shipped_qty,
       TRY_CAST(doc ->> 'shipped_date' AS DATE) AS shipped_date,
       TRY_CAST(doc ->> 'delivered_date' AS DATE) AS delivered_date
FROM orders JOIN items USING (file_name, line_no)
