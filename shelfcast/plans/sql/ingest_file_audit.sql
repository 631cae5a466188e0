-- What became of each staged fact file's lines, and which files are copies.
-- uses: ingest_sales_csv, ingest_inventory_json, ingest_po_json
WITH accepted AS (
    SELECT file_name, line_no, true AS is_accepted FROM ingest_sales_csv
    UNION SELECT file_name, line_no, true FROM ingest_inventory_json
    UNION SELECT file_name, line_no, true FROM ingest_po_json
),
files AS (
    SELECT file_name, feed, count(*) AS n_lines, count(is_accepted) AS n_accepted,
           count(*) FILTER (trim(raw_line, ' ') = '' OR feed = 'sales' AND line_no = 1) AS n_skipped,
           list(raw_line ORDER BY line_no) AS content, min(landed_at) AS landed_at
    FROM stage_lines LEFT JOIN accepted USING (file_name, line_no)
    WHERE feed IN ('sales', 'inventory', 'po')
    GROUP BY file_name, feed
)
SELECT file_name, feed, n_lines, n_skipped, n_accepted, n_lines - n_skipped - n_accepted AS n_rejected,
       nullif(first_value(file_name) OVER (
           PARTITION BY feed, content ORDER BY landed_at, file_name
       ), file_name) AS copy_of
FROM files
