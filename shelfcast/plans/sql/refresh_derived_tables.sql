-- Row counts and control totals of the five derived tables.
-- uses: sales_daily, inventory_position, otif_orderline, stockout_daily, demand_features
SELECT table_name, layer, row_count, coalesce(total, 0)::DECIMAL(22,3) AS control_total
FROM (
    SELECT 'sales_daily' AS table_name, 'silver' AS layer, count(*) AS row_count, sum(qty) AS total FROM sales_daily
    UNION ALL SELECT 'inventory_position', 'silver', count(*), sum(on_hand) FROM inventory_position
    UNION ALL SELECT 'otif_orderline', 'gold', count(*), sum(otif_flag)::BIGINT FROM otif_orderline
    UNION ALL SELECT 'stockout_daily', 'gold', count(*), sum(lost_sale_flag)::BIGINT FROM stockout_daily
    UNION ALL SELECT 'demand_features', 'features', count(*), sum(qty_lag7) FROM demand_features
)
