-- Each distinct till line with trimmed ids, its copies and what is wrong with it.
SELECT *,
       CASE WHEN txn_ts IS NULL OR store_id IS NULL OR sku_id IS NULL OR qty IS NULL THEN 'missing_value'
            WHEN store_id NOT IN (SELECT store_id FROM dim_store) THEN 'unknown_store'
            WHEN sku_id NOT IN (SELECT sku_id FROM dim_sku) THEN 'unknown_sku'
            ELSE 'valid' END AS status
FROM (
    SELECT txn_ts, nullif(trim(store_id, ' '), '') AS store_id, nullif(trim(sku_id, ' '), '') AS sku_id, qty, revenue,
           min(loaded_at) AS loaded_at, count(*) AS copies
    FROM fact_sales_raw
    GROUP BY ALL
)
