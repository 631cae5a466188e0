-- Daily sales as the two app readers see them.
-- uses: held_roles, row_access_by_region, sales_daily
SELECT grantee AS reader, d, store_id, sku_id, region, qty, sales_daily.revenue,
       CASE WHEN grantee IN (SELECT holder FROM held_roles WHERE held = 'planner')
            THEN round(qty * unit_cost, 2)::DECIMAL(22,2) END AS cost
FROM row_access_by_region JOIN sales_daily USING (store_id) LEFT JOIN dim_sku USING (sku_id)
WHERE grantee IN ('user_02', 'desk_a')
