-- Planned units and revenue per series, calendar day and promotion. The base is rounded in whole thousandths.
-- uses: selling_days, promo_days
WITH totals AS (
    SELECT store_id, sku_id, (sum(qty) * 1000)::BIGINT AS milli, count(*) AS n FROM selling_days GROUP BY ALL
),
grid AS (
    SELECT d, store_id, sku_id, unit_price,
           (sign(milli) * ((2 * abs(milli) + n) // (2 * n)))::DECIMAL(19,0) * 0.001 AS base
    FROM totals JOIN dim_store USING (store_id) JOIN dim_sku USING (sku_id), dim_date
),
planned AS (
    SELECT d, store_id, sku_id, unit_price, coalesce(lift_factor, 1)::DECIMAL(6,3) AS lift,
           floor(base * [1.0, 1.0, 1.0, 1.0, 1.0, 1.1, 1.2][isodow(d)] * lift)::BIGINT AS qty
    FROM grid LEFT JOIN promo_days USING (d, store_id, sku_id)
)
SELECT d, store_id, sku_id, lift, qty, round(qty * unit_price, 2)::DECIMAL(22,2) AS revenue FROM planned WHERE qty > 0
