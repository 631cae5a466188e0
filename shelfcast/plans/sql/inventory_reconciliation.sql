-- Closing stock against the day before's, deliveries and sales.
-- uses: conform_inventory, conform_sales, po_lines_merge
WITH openings AS (SELECT d + 1 AS d, store_id, sku_id, on_hand AS opening FROM conform_inventory),
sales AS (
    SELECT txn_ts::DATE AS d, store_id, sku_id, sum(qty) AS went FROM conform_sales WHERE status = 'valid' GROUP BY ALL
),
receipts AS (SELECT delivered_date AS d, store_id, sku_id, sum(shipped_qty) AS came FROM po_lines_merge GROUP BY ALL)
SELECT d, store_id, sku_id, opening, coalesce(came, 0)::DECIMAL(22,3) AS received,
       coalesce(went, 0)::DECIMAL(22,3) AS sold,
       on_hand AS closing, (closing - opening - received + sold)::DECIMAL(22,3) AS unexplained
FROM conform_inventory
JOIN openings USING (d, store_id, sku_id)
LEFT JOIN sales USING (d, store_id, sku_id)
LEFT JOIN receipts USING (d, store_id, sku_id)
WHERE unexplained <> 0
