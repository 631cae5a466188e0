-- The four kinds of action, the transfer by comparing every pair of stores.
-- uses: present_needs
WITH needs AS (
    SELECT * FROM present_needs JOIN dim_sku USING (sku_id) LEFT JOIN dim_store USING (store_id)
    WHERE unit_cost IS NOT NULL AND unit_price IS NOT NULL
),
candidates AS (
    SELECT store_id, sku_id, 'reorder' AS action, shortfall::DECIMAL(22,3) AS qty, NULL::VARCHAR AS from_store,
           unit_cost AS cost_each, unit_price AS impact_each
    FROM needs
    UNION ALL
    (SELECT a.store_id, a.sku_id, 'transfer', least(a.shortfall, b.surplus), b.store_id,
            a.unit_price * 0.05, a.unit_price
     FROM needs a JOIN needs b ON a.sku_id = b.sku_id AND a.region = b.region AND a.store_id <> b.store_id
     QUALIFY row_number() OVER (PARTITION BY a.store_id, a.sku_id ORDER BY b.surplus DESC, b.store_id) = 1)
    UNION ALL
    SELECT store_id, sku_id, 'price', surplus, NULL, unit_price * 0.10, unit_price
    FROM needs WHERE units > 0 AND on_hand * n > 60 * units
    UNION ALL
    SELECT store_id, sku_id, 'exposure', on_hand, NULL, 0, unit_price * 0.05 FROM needs WHERE units = 0
)
SELECT store_id, sku_id, action, qty::DECIMAL(22,3) AS qty, from_store,
       round(qty * cost_each, 2)::DECIMAL(22,2) AS cost, round(qty * impact_each, 2)::DECIMAL(22,2) AS impact
FROM candidates
WHERE qty > 0
