-- Every snapshot once, with whether any promotion covers it.
-- uses: promoted_days
SELECT d, store_id, sku_id, on_hand, on_order, promoted IS NOT NULL AS promo_active
FROM (SELECT *, as_of_date AS d FROM fact_inventory_raw)
LEFT JOIN promoted_days USING (d, store_id, sku_id)
