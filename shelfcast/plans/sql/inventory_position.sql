-- Covered snapshots once per promotion, and the others once.
-- uses: promo_days
WITH snapshots AS (SELECT as_of_date AS d, store_id, sku_id, on_hand, on_order FROM fact_inventory_raw)
SELECT snapshots.*, true AS promo_active FROM snapshots JOIN promo_days USING (d, store_id, sku_id)
UNION ALL
SELECT snapshots.*, false FROM snapshots ANTI JOIN promo_days USING (d, store_id, sku_id)
