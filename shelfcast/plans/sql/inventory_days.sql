-- Mean stock value over mean daily cost of sales, per store.
-- uses: stock_days
WITH stock AS (SELECT * FROM stock_days JOIN dim_sku USING (sku_id) WHERE unit_cost IS NOT NULL),
held AS (
    SELECT store_id, count(DISTINCT d) AS n_days, sum(on_hand::DECIMAL(22,3) * unit_cost) AS value
    FROM stock GROUP BY ALL
),
sold AS (
    SELECT store_id, sum(qty::DECIMAL(22,3) * unit_cost) AS cost
    FROM (SELECT *, txn_ts::DATE AS d FROM fact_sales_raw JOIN dim_sku USING (sku_id))
    SEMI JOIN stock USING (store_id, d)
    GROUP BY ALL
)
SELECT store_id, n_days, value::DOUBLE / n_days AS avg_stock_value,
       coalesce(cost, 0)::DOUBLE / n_days AS avg_daily_cost,
       CASE WHEN cost > 0 THEN avg_stock_value / avg_daily_cost END AS inventory_days
FROM held LEFT JOIN sold USING (store_id)
