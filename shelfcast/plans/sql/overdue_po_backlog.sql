-- The order lines overdue at each store on each calendar day.
-- uses: po_lines_merge
SELECT store_id, d, count(*) AS n_lines, sum(coalesce(ordered_qty, 0))::DECIMAL(22,3) AS overdue_qty,
       (d - min(promised_date))::INTEGER AS max_days_overdue
FROM po_lines_merge
JOIN dim_date ON d > promised_date AND (d < delivered_date OR delivered_date IS NULL)
GROUP BY store_id, d
