-- Daily sales, and what the lines loaded from the cutoff on did to each row.
SELECT txn_ts::DATE AS d, store_id, sku_id, sum(qty)::DECIMAL(22,3) AS qty, sum(revenue)::DECIMAL(22,2) AS revenue,
       CASE WHEN bool_and(is_new) THEN 'inserted' WHEN bool_or(is_new) THEN 'updated' ELSE 'kept' END AS outcome
FROM (SELECT *, loaded_at >= TIMESTAMP '2025-01-27' AS is_new FROM fact_sales_raw)
GROUP BY ALL
