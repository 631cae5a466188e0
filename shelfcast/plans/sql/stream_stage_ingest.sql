-- Per fact feed, the typed rows, the rejected lines and the total quantity.
-- uses: ingest_sales_csv, ingest_inventory_json, ingest_po_json, ingest_file_audit
SELECT feed, bronze_rows,
       (SELECT coalesce(sum(n_rejected), 0) FROM ingest_file_audit a
        WHERE a.feed = loaded.feed)::BIGINT AS quarantined_lines,
       coalesce(total, 0)::DECIMAL(22,3) AS qty_total
FROM (
    SELECT 'sales' AS feed, count(*) AS bronze_rows, sum(qty) AS total FROM ingest_sales_csv
    UNION ALL SELECT 'inventory', count(*), sum(on_hand) FROM ingest_inventory_json
    UNION ALL SELECT 'po', count(*), sum(ordered_qty) FROM ingest_po_json
) loaded
