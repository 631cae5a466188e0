-- Each store's ten actions of greatest net impact.
-- uses: recommend_actions
SELECT store_id,
       (row_number() OVER (PARTITION BY store_id ORDER BY impact - cost DESC, sku_id, action))::INTEGER AS priority,
       sku_id, action, qty, cost, impact, (impact - cost)::DECIMAL(22,2) AS net_impact
FROM recommend_actions
QUALIFY priority <= 10
