-- Every promotion row on every calendar day that it covers.
SELECT d, store_id, sku_id, promo_type, lift_factor
FROM fact_promo_raw
JOIN dim_date ON start_date <= d AND d <= end_date
