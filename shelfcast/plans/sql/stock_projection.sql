-- Stock rolled forward one day at a time for two weeks.
-- uses: present_needs, po_lines_merge
WITH RECURSIVE due AS (
    SELECT store_id, sku_id, promised_date - 1 AS d, sum(ordered_qty) AS coming
    FROM po_lines_merge
    WHERE ordered_qty > 0 AND (delivered_date IS NULL OR delivered_date > DATE '2025-01-31')
    GROUP BY ALL
),
days (store_id, sku_id, d, demand, arrivals, balance) AS (
    SELECT store_id, sku_id, DATE '2025-01-31', (((2000 * units)::BIGINT + n) // (2 * n))::DECIMAL(19,0) * 0.001,
           0::DECIMAL(22,3), on_hand::DECIMAL(22,3)
    FROM present_needs
    UNION ALL
    SELECT store_id, sku_id, d + 1, demand, coalesce(coming, 0), greatest(balance, 0) + coalesce(coming, 0) - demand
    FROM days LEFT JOIN due USING (store_id, sku_id, d)
    WHERE d < DATE '2025-02-14'
)
SELECT store_id, sku_id, d, arrivals, greatest(balance, 0) AS stock, greatest(-balance, 0) AS unmet
FROM days
WHERE d > DATE '2025-01-31'
