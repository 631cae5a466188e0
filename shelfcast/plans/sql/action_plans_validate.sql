-- Each raw answer with its status and, if valid, its typed fields.
WITH documents AS (SELECT *, TRY_CAST(response AS JSON) AS doc FROM action_plans_raw),
typed AS (
    SELECT plan_id, store_id, sku_id,
           CASE WHEN json_type(doc -> 'action') = 'VARCHAR' THEN lower(trim(doc ->> 'action', ' ')) END AS kind,
           TRY_CAST((doc -> 'qty')::VARCHAR AS DECIMAL(12,3)) AS units,
           TRY_CAST((doc -> 'est_cost')::VARCHAR AS DECIMAL(12,2)) AS cost,
           TRY_CAST((doc -> 'est_impact')::VARCHAR AS DECIMAL(12,2)) AS impact,
           CASE WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'not_json'
                WHEN kind IS NULL OR kind NOT IN ('reorder', 'transfer', 'price', 'exposure') THEN 'bad_action'
                WHEN units IS NULL OR units <= 0 THEN 'bad_qty'
                WHEN cost IS NULL OR cost < 0 OR impact IS NULL OR impact < 0 THEN 'bad_amount'
                ELSE 'valid' END AS status
    FROM documents
)
SELECT plan_id, store_id, sku_id, status, action, qty, est_cost, est_impact
FROM typed
LEFT JOIN (
    SELECT plan_id, kind AS action, units AS qty, cost AS est_cost, impact AS est_impact
    FROM typed WHERE status = 'valid'
) USING (plan_id)
