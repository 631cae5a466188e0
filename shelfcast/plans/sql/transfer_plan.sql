-- The overlap of every giver's and every receiver's stretch of units within a region and SKU.
-- uses: present_needs
WITH needs AS (SELECT * FROM present_needs JOIN dim_store USING (store_id)),
receivers AS (
    SELECT region, sku_id, store_id AS to_store, shortfall,
           sum(shortfall) OVER (PARTITION BY region, sku_id ORDER BY shortfall DESC, store_id) AS wanted
    FROM needs WHERE shortfall > 0
),
givers AS (
    SELECT region, sku_id, store_id AS from_store, surplus,
           sum(surplus) OVER (PARTITION BY region, sku_id ORDER BY surplus DESC, store_id) AS offered
    FROM needs WHERE shortfall <= 0 AND surplus > 0
)
SELECT region, sku_id, from_store, to_store,
       (least(wanted, offered) - greatest(wanted - shortfall, offered - surplus))::BIGINT AS qty
FROM receivers JOIN givers USING (region, sku_id)
WHERE qty > 0
