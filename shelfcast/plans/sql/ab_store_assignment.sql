-- Each store's arm and its trade in the three months before the trial.
SELECT store_id, region,
       CASE WHEN ('0x' || left(md5(store_id), 8))::BIGINT % 2 = 1 THEN 'test' ELSE 'control' END AS arm,
       coalesce(sum(revenue), 0)::DECIMAL(22,2) AS pre_revenue, count(DISTINCT txn_ts::DATE) AS pre_days
FROM dim_store
LEFT JOIN (SELECT * FROM fact_sales_raw
 WHERE txn_ts::DATE BETWEEN DATE '2024-08-01' AND DATE '2024-10-31') USING (store_id)
GROUP BY store_id, region
