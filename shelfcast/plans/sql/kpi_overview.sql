-- The four headline measures for every region and calendar month.
-- uses: sales_daily, otif_orderline, stockout_daily, stock_days
WITH facts AS (
    SELECT store_id, d, revenue, qty * unit_cost AS cost FROM sales_daily LEFT JOIN dim_sku USING (sku_id)
    UNION ALL BY NAME SELECT store_id, promised_date AS d, otif_flag FROM otif_orderline
    UNION ALL BY NAME SELECT store_id, d, lost_sale_flag FROM stockout_daily
    UNION ALL BY NAME
    SELECT store_id, d, on_hand::DECIMAL(22,3) * unit_cost AS stock FROM stock_days JOIN dim_sku USING (sku_id)
),
cells AS (SELECT DISTINCT store_id, region, date_trunc('month', d)::DATE AS month FROM dim_store, dim_date)
SELECT region, month, sum(revenue)::DECIMAL(22,2) AS revenue, avg(otif_flag) AS otif_rate,
       avg(lost_sale_flag) AS stockout_rate,
       CASE WHEN sum(cost) > 0 THEN sum(stock)::DOUBLE / sum(cost)::DOUBLE END AS inventory_days
FROM cells LEFT JOIN facts ON facts.store_id = cells.store_id AND date_trunc('month', d)::DATE = month
GROUP BY region, month
