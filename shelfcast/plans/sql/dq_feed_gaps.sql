-- The stretches between two reports of a store in a feed.
WITH reports AS (
    SELECT 'sales' AS feed, store_id, txn_ts::DATE AS d FROM fact_sales_raw
    UNION SELECT 'inventory', store_id, as_of_date FROM fact_inventory_raw
)
SELECT feed, store_id, lag(d) OVER (PARTITION BY feed, store_id ORDER BY d) + 1 AS first_day, d - 1 AS last_day,
       (last_day - first_day + 1)::INTEGER AS n_days
FROM reports SEMI JOIN dim_store USING (store_id) SEMI JOIN dim_date USING (d)
QUALIFY n_days > 0
