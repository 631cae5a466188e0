-- All till lines of the series in the first ten of a hundred buckets.
SELECT txn_ts, store_id, sku_id, qty, revenue,
       (('0x' || left(md5(store_id || '|' || sku_id), 8))::BIGINT % 100)::INTEGER AS bucket
FROM fact_sales_raw
WHERE bucket < 10
