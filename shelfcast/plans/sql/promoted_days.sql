-- The series days on which at least one promotion runs.
-- uses: promo_days
SELECT DISTINCT d, store_id, sku_id, true AS promoted FROM promo_days
