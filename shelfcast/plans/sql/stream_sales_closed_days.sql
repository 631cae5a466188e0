-- The closed days, from the lines that were loaded before their day closed.
SELECT txn_ts::DATE AS d, store_id, sku_id, count(*) AS n_lines,
       sum(qty)::DECIMAL(22,3) AS qty, sum(revenue)::DECIMAL(22,2) AS revenue
FROM (SELECT *, txn_ts::DATE + INTERVAL 72 HOUR AS closes FROM fact_sales_raw)
WHERE loaded_at < closes AND closes <= (SELECT max(loaded_at) FROM fact_sales_raw)
GROUP BY ALL
