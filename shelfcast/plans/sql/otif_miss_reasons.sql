-- Why due order lines missed, per category.
-- uses: po_lines_merge
WITH due AS (
    SELECT *, delivered_date > promised_date AS late, shipped_qty < ordered_qty AS short
    FROM po_lines_merge LEFT JOIN dim_sku USING (sku_id)
    WHERE promised_date <= DATE '2025-01-31'
)
SELECT category,
       CASE WHEN delivered_date IS NULL THEN 'undelivered' WHEN short IS NULL THEN 'qty_unknown'
            WHEN late AND short THEN 'late_and_short' WHEN late THEN 'late' WHEN short THEN 'short'
            ELSE 'met' END AS reason,
       count(*) AS n_lines,
       count(*) / sum(count(*)) OVER (PARTITION BY category) AS share,
       coalesce(sum(ordered_qty - shipped_qty) FILTER (short), 0)::DECIMAL(22,3) AS short_qty,
       coalesce(sum(delivered_date - promised_date) FILTER (late), 0)::BIGINT AS days_late
FROM due
GROUP BY category, reason
