-- The stores that each grantee may see, with their sales.
-- uses: held_roles
WITH sees AS (
    SELECT DISTINCT holder, granted AS region
    FROM held_roles JOIN access_grants ON grantee = held WHERE grant_kind = 'REGION'
),
totals AS (SELECT store_id, count(*) AS n, sum(revenue) AS total FROM fact_sales_raw GROUP BY ALL)
SELECT holder AS grantee, store_id, region, coalesce(n, 0) AS n_lines, coalesce(total, 0)::DECIMAL(22,2) AS revenue
FROM sees JOIN dim_store USING (region) LEFT JOIN totals USING (store_id)
