-- The daily sales that have a day, both ids and a quantity.
-- uses: sales_daily
SELECT d, store_id, sku_id, qty
FROM sales_daily
WHERE d IS NOT NULL AND store_id IS NOT NULL AND sku_id IS NOT NULL AND qty IS NOT NULL
