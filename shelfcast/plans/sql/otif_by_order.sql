-- Whole orders judged by their current lines.
-- uses: po_lines_merge
SELECT po_id, count(*) AS n_lines,
       bool_and((delivered_date <= promised_date) IS TRUE)::INTEGER AS on_time,
       bool_and((shipped_qty >= ordered_qty) IS TRUE)::INTEGER AS in_full,
       on_time * in_full AS otif_flag,
       (sum(CASE WHEN shipped_qty > ordered_qty THEN ordered_qty WHEN shipped_qty > 0 THEN shipped_qty ELSE 0 END)
           FILTER (ordered_qty > 0))::DOUBLE / (sum(ordered_qty) FILTER (ordered_qty > 0))::DOUBLE AS fill_rate
FROM po_lines_merge
GROUP BY po_id
