-- Each selling day with the mean of the seven before.
-- uses: selling_days
SELECT *, avg(qty) OVER week AS forecast, (count(*) OVER week)::INTEGER AS n_prior
FROM selling_days
WINDOW week AS (PARTITION BY store_id, sku_id ORDER BY d ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
