-- Each spell without stock, and what stood in the way on its first day.
-- uses: stockout_episodes, stock_days, po_lines_merge, promoted_days
SELECT e.store_id, e.sku_id, first_day, last_day, n_days,
       CASE WHEN bool_or(promised_date BETWEEN d - 13 AND d AND (delivered_date > d) IS NOT FALSE) THEN 'late_delivery'
            WHEN bool_or(delivered_date BETWEEN d - 13 AND d AND shipped_qty < ordered_qty) THEN 'short_delivery'
            WHEN promoted THEN 'promotion'
            WHEN on_order > 0 THEN 'ordered_too_late'
            ELSE 'nothing_ordered' END AS cause
FROM (SELECT *, first_day AS d FROM stockout_episodes) e
JOIN stock_days USING (d, store_id, sku_id)
LEFT JOIN promoted_days USING (d, store_id, sku_id)
LEFT JOIN po_lines_merge USING (store_id, sku_id)
GROUP BY e.store_id, e.sku_id, first_day, last_day, n_days, promoted, on_order
