-- Each series day with a stock count: the greatest counts, and the units sold.
-- uses: sales_daily
SELECT d, store_id, sku_id, on_hand, on_order, coalesce(qty, 0) AS sold
FROM (
    SELECT as_of_date AS d, store_id, sku_id, max(on_hand) AS on_hand,
           coalesce(max(on_order), 0)::DECIMAL(12,3) AS on_order
    FROM fact_inventory_raw
    WHERE as_of_date IS NOT NULL AND store_id IS NOT NULL AND sku_id IS NOT NULL AND on_hand IS NOT NULL
    GROUP BY ALL
)
LEFT JOIN sales_daily USING (d, store_id, sku_id)
