-- Each empty day against the stocked days of the four weeks before.
-- uses: stock_days
WITH compared AS (
    SELECT e.d, e.store_id, e.sku_id, e.sold, avg(s.sold) AS usual_qty
    FROM stock_days e
    LEFT JOIN (SELECT * FROM stock_days WHERE on_hand > 0) s
           ON s.store_id = e.store_id AND s.sku_id = e.sku_id AND s.d >= e.d - 28 AND s.d < e.d
    WHERE e.on_hand <= 0
    GROUP BY ALL
)
SELECT d, store_id, sku_id, sold, usual_qty,
       CASE WHEN usual_qty < sold THEN 0 ELSE usual_qty - sold END AS lost_qty,
       lost_qty * unit_price AS lost_revenue
FROM compared LEFT JOIN dim_sku USING (sku_id)
