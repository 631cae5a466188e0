-- Totals of the newest valid plan per series, action and month.
-- uses: action_plans_validate
WITH kept AS (
    SELECT v.*, date_trunc('month', created_at)::DATE AS month
    FROM action_plans_validate v JOIN action_plans_raw USING (plan_id)
    WHERE status = 'valid' AND v.store_id IS NOT NULL AND v.sku_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY v.store_id, v.sku_id, action, month ORDER BY created_at DESC, plan_id DESC
    ) = 1
)
SELECT region, month, action, count(*) AS n_plans, sum(est_cost)::DECIMAL(22,2) AS est_cost,
       sum(est_impact)::DECIMAL(22,2) AS est_impact, sum(est_impact - est_cost)::DECIMAL(22,2) AS est_saving
FROM kept LEFT JOIN dim_store USING (store_id)
GROUP BY ALL
