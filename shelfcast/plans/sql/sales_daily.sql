-- Units and revenue per day, store and SKU.
SELECT txn_ts::DATE AS d, store_id, sku_id,
       sum(qty)::DECIMAL(22,3) AS qty,
       sum(revenue)::DECIMAL(22,2) AS revenue
FROM fact_sales_raw
GROUP BY ALL
