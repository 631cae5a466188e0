-- Test against control stores on three metrics, with Welch's t statistic.
-- uses: ab_store_assignment, sales_daily, otif_orderline, stockout_daily
WITH facts AS (
    SELECT 'otif_rate' AS metric, store_id, promised_date AS d, otif_flag::DECIMAL(22,2) AS x FROM otif_orderline
    UNION ALL SELECT 'stockout_rate', store_id, d, lost_sale_flag FROM stockout_daily
    UNION ALL SELECT 'revenue', store_id, d, revenue FROM sales_daily
),
stores AS (
    SELECT metric, arm = 'test' AS tested, CASE WHEN metric = 'revenue' THEN sum(x)::DOUBLE ELSE avg(x) END AS value
    FROM facts JOIN ab_store_assignment USING (store_id)
    WHERE d BETWEEN DATE '2024-11-01' AND DATE '2025-01-31'
    GROUP BY metric, store_id, arm
)
SELECT metric, count(value) FILTER (tested) AS n_test, count(value) FILTER (NOT tested) AS n_control,
       avg(value) FILTER (tested) AS mean_test, avg(value) FILTER (NOT tested) AS mean_control,
       mean_test - mean_control AS difference,
       difference / nullif(
           sqrt(var_samp(value) FILTER (tested) / n_test + var_samp(value) FILTER (NOT tested) / n_control), 0
       ) AS t_stat
FROM unnest(['otif_rate', 'stockout_rate', 'revenue']) AS metrics (metric) LEFT JOIN stores USING (metric)
GROUP BY metric
