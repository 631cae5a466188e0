-- The staged sales lines that parse, typed.
WITH split AS (
    SELECT file_name, line_no,
           list_transform(
               regexp_extract_all(raw_line || ',', ' *("(?:[^"]|"")*"|[^,]*) *,', 1),
               lambda f: nullif(trim(CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END, ' '), '')
           ) AS f
    FROM stage_lines
    WHERE feed = 'sales' AND line_no <> 1
      AND regexp_full_match(raw_line || ',', '( *("([^"]|"")*" *|[^", ][^,]*)?,){5}')
),
typed AS (
    SELECT *, TRY_CAST(f[1] AS TIMESTAMP) AS txn_ts,
           TRY_CAST(f[4] AS DECIMAL(12,3)) AS qty, TRY_CAST(f[5] AS DECIMAL(12,2)) AS revenue
    FROM split
)
SELECT file_name, line_no, txn_ts, f[2] AS store_id, f[3] AS sku_id, qty, revenue
FROM typed
WHERE (f[1] IS NULL OR strftime(txn_ts, '%Y-%m-%d %H:%M:%S') = f[1])
  AND (f[4] IS NULL OR qty IS NOT NULL AND regexp_full_match(f[4], '[+-]?\d+(\.\d+)?'))
  AND (f[5] IS NULL OR revenue IS NOT NULL AND regexp_full_match(f[5], '[+-]?\d+(\.\d+)?'))
