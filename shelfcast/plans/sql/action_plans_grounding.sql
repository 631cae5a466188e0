-- Each valid plan against the newest snapshot loaded before it was written.
-- uses: action_plans_validate
WITH plans AS (
    SELECT v.*, created_at, qty::DECIMAL(22,3) * unit_cost AS true_cost
    FROM action_plans_validate v JOIN action_plans_raw USING (plan_id) LEFT JOIN dim_sku ON dim_sku.sku_id = v.sku_id
    WHERE status = 'valid'
)
SELECT plan_id, action, as_of_date AS stock_day, on_hand,
       CASE WHEN on_hand IS NULL THEN 'no_stock_data'
            WHEN action IN ('price', 'exposure') AND qty > on_hand THEN 'exceeds_stock'
            WHEN action = 'reorder' AND 4 * abs(est_cost - true_cost) > true_cost THEN 'cost_off'
            ELSE 'grounded' END AS verdict
FROM plans
LEFT JOIN (SELECT * FROM fact_inventory_raw WHERE as_of_date IS NOT NULL AND on_hand IS NOT NULL) s
       ON s.store_id = plans.store_id AND s.sku_id = plans.sku_id AND s.loaded_at <= created_at
QUALIFY row_number() OVER (PARTITION BY plan_id ORDER BY as_of_date DESC, loaded_at DESC, on_hand DESC) = 1
