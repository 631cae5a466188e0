-- Each stock day with the units sold on it and the 27 stock days before, and the number of those days.
-- uses: stock_days
SELECT *, greatest(sum(sold) OVER recent, 0)::DECIMAL(24,3) AS units, (count(*) OVER recent)::INTEGER AS n
FROM stock_days
WINDOW recent AS (PARTITION BY store_id, sku_id ORDER BY d ROWS 27 PRECEDING)
