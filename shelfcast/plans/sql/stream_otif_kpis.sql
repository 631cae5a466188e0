-- Delivery counts per store and month over the current order lines.
-- uses: po_lines_merge
SELECT store_id, date_trunc('month', promised_date)::DATE AS month, count(*) AS n_lines,
       count(*) FILTER (delivered_date <= promised_date) AS n_on_time,
       count(*) FILTER (shipped_qty >= ordered_qty) AS n_in_full,
       count(*) FILTER (delivered_date <= promised_date AND shipped_qty >= ordered_qty) AS n_otif
FROM po_lines_merge
GROUP BY ALL
