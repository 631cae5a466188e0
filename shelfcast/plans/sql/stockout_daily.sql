-- Selling days paired with their inventory position rows.
-- uses: sales_daily, inventory_position
SELECT d, store_id, sku_id, qty, on_hand, ((on_hand <= 0 AND qty > 0) IS TRUE)::INTEGER AS lost_sale_flag
FROM sales_daily
JOIN inventory_position USING (d, store_id, sku_id)
