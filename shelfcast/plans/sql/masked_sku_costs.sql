-- The product dimension as each standard role sees it.
-- uses: held_roles
WITH readers AS (
    SELECT reader,
           reader <> 'planner' AND reader NOT IN (SELECT holder FROM held_roles WHERE held = 'planner') AS masked
    FROM unnest(['viewer', 'planner', 'dataeng', 'admin']) AS roles (reader)
)
SELECT reader, sku_id, sku_name, category, CASE WHEN NOT masked THEN unit_cost END AS unit_cost, unit_price, masked
FROM readers, dim_sku
