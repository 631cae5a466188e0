-- Lines, units, revenue and margin under every subset of region, category and month.
WITH lines AS (
    SELECT *, date_trunc('month', txn_ts)::DATE AS month
    FROM fact_sales_raw LEFT JOIN dim_store USING (store_id) LEFT JOIN dim_sku USING (sku_id)
)
SELECT ['region,category,month', 'region,category', 'region,month', 'region', 'category,month', 'category', 'month',
        'total'][1 + grouping(region, category, month)] AS grouped_by,
       region, category, month, count(*) AS n_lines, sum(qty)::DECIMAL(22,3) AS qty,
       sum(revenue)::DECIMAL(22,2) AS revenue,
       round(sum(revenue - qty::DECIMAL(22,3) * unit_cost), 2)::DECIMAL(22,2) AS margin
FROM lines
GROUP BY CUBE (region, category, month)
HAVING count(*) > 0
