-- Every staged JSON object and order item, and whether each field that its feed knows is of the right kind.
WITH documents AS (
    SELECT *, TRY_CAST(raw_line AS JSON) AS doc FROM stage_lines WHERE json_type(TRY_CAST(raw_line AS JSON)) = 'OBJECT'
),
objects AS (
    SELECT feed AS kind, file_name, line_no, landed_at, 0 AS item_no, doc FROM documents
    UNION ALL
    SELECT 'po_item', file_name, line_no, landed_at, generate_subscripts(items, 1)::INTEGER, unnest(items)
    FROM (SELECT *, json_extract(doc, '$.lines[*]') AS items FROM documents WHERE feed = 'po')
),
declared (kind, field, type) AS (
    VALUES ('inventory', 'as_of_date', 'day'), ('inventory', 'store_id', 'text'), ('inventory', 'sku_id', 'text'),
           ('inventory', 'on_hand', 'quantity'), ('inventory', 'on_order', 'quantity'),
           ('po', 'po_id', 'text'), ('po', 'store_id', 'text'), ('po', 'promised_date', 'day'),
           ('po_item', 'sku_id', 'text'), ('po_item', 'ordered_qty', 'quantity'),
           ('po_item', 'shipped_qty', 'quantity'),
           ('po_item', 'shipped_date', 'day'), ('po_item', 'delivered_date', 'day'),
           ('sku', 'sku_id', 'text'), ('sku', 'sku_name', 'text'), ('sku', 'category', 'text'),
           ('sku', 'subcategory', 'text'), ('sku', 'unit_cost', 'price'), ('sku', 'unit_price', 'price')
),
fields AS (
    SELECT *, json_type(doc -> field) AS found, doc ->> field AS text FROM objects JOIN declared USING (kind)
)
SELECT kind, file_name, line_no, landed_at, item_no, doc,
       json_type(doc) IS NOT DISTINCT FROM 'OBJECT' AND bool_and((
           CASE WHEN text IS NULL THEN true
                WHEN type = 'text' THEN found = 'VARCHAR'
                WHEN type = 'day' THEN found = 'VARCHAR' AND strftime(TRY_CAST(text AS DATE), '%Y-%m-%d') = text
                WHEN found NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN false
                WHEN type = 'quantity' THEN TRY_CAST(text AS DECIMAL(12,3)) IS NOT NULL
                ELSE TRY_CAST(text AS DECIMAL(12,4)) IS NOT NULL END
       ) IS TRUE) AS good
FROM fields
GROUP BY kind, file_name, line_no, landed_at, item_no, doc
