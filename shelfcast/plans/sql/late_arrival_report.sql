-- Rows per table and number of days between their own day and their loading.
SELECT table_name, (loaded_at::DATE - d)::INTEGER AS days_late, count(*) AS n_rows,
       sum(count(*)) OVER (PARTITION BY table_name ORDER BY days_late)
           / sum(count(*)) OVER (PARTITION BY table_name) AS arrived_share
FROM (
    SELECT 'fact_sales_raw' AS table_name, txn_ts::DATE AS d, loaded_at FROM fact_sales_raw
    UNION ALL SELECT 'fact_inventory_raw', as_of_date, loaded_at FROM fact_inventory_raw
    UNION ALL SELECT 'fact_poshipments_raw', delivered_date, loaded_at FROM fact_poshipments_raw
)
WHERE d IS NOT NULL
GROUP BY table_name, days_late
