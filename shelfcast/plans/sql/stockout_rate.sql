-- Stockout rates per store and month, on selling days and on all stock days.
-- uses: stockout_daily, stock_days
WITH months AS (
    SELECT DISTINCT store_id, date_trunc('month', as_of_date)::DATE AS month
    FROM fact_inventory_raw
    WHERE as_of_date IS NOT NULL AND store_id IS NOT NULL AND sku_id IS NOT NULL
),
selling AS (
    SELECT store_id, date_trunc('month', d)::DATE AS month, count(*) AS n_selling, avg(lost_sale_flag) AS stockout_rate
    FROM stockout_daily GROUP BY ALL
),
stocked AS (
    SELECT store_id, date_trunc('month', d)::DATE AS month, count(*) AS n_stocked,
           avg((on_hand <= 0)::INTEGER) AS empty_rate
    FROM stock_days GROUP BY ALL
)
SELECT store_id, month, coalesce(n_selling, 0) AS sales_rows, stockout_rate,
       coalesce(n_stocked, 0) AS stock_days, empty_rate
FROM months LEFT JOIN selling USING (store_id, month) LEFT JOIN stocked USING (store_id, month)
