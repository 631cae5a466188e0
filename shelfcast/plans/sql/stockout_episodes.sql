-- Runs of consecutive days without stock.
-- uses: stock_days
WITH runs AS (
    SELECT store_id, sku_id, min(d) AS first_day, max(d) AS last_day, count(*)::INTEGER AS n_days
    FROM (
        SELECT *, d - (row_number() OVER (PARTITION BY store_id, sku_id ORDER BY d))::INTEGER AS run
        FROM stock_days WHERE on_hand <= 0
    )
    GROUP BY store_id, sku_id, run
)
SELECT *, EXISTS (
    SELECT 1 FROM stock_days s
    WHERE s.store_id = runs.store_id AND s.sku_id = runs.sku_id AND s.d = last_day + 1 AND s.on_hand > 0
) AS restocked
FROM runs
