-- The reorder rule replayed day by day, in thousandths of a unit. Only the last four days' orders can be open.
WITH RECURSIVE counts AS (
    SELECT as_of_date AS d, store_id, sku_id, max(on_hand) AS on_hand
    FROM fact_inventory_raw
    WHERE as_of_date IS NOT NULL AND store_id IS NOT NULL AND sku_id IS NOT NULL AND on_hand IS NOT NULL
    GROUP BY ALL
),
sold AS (SELECT txn_ts::DATE AS d, store_id, sku_id, sum(qty) AS qty FROM fact_sales_raw GROUP BY ALL),
days AS MATERIALIZED (
    SELECT d, store_id, sku_id, row_number() OVER series AS n,
           (greatest(on_hand, 0) * 1000)::BIGINT AS on_hand,
           (greatest(coalesce(qty, 0), 0) * 1000)::BIGINT AS wanted,
           (greatest(sum(coalesce(qty, 0)) OVER (series ROWS 27 PRECEDING), 0) * 1000)::BIGINT AS recent
    FROM counts LEFT JOIN sold USING (d, store_id, sku_id)
    WINDOW series AS (PARTITION BY store_id, sku_id ORDER BY d)
),
replay AS (
    SELECT store_id, sku_id, target_days, 0::BIGINT AS n, on_hand AS stock, 0::BIGINT AS served, 0::BIGINT AS lost,
           0::BIGINT AS ordered, []::STRUCT(placed DATE, qty BIGINT)[] AS orders
    FROM days, (VALUES (7), (14), (30)) AS targets (target_days)
    WHERE n = 1
    UNION ALL
    SELECT store_id, sku_id, target_days, n, available - given, given, wanted - given, new_order,
           list_append(still_open, {'placed': d, 'qty': new_order})
    FROM (
        SELECT *, (greatest(target_days * recent - least(n, 28) * (total - given), 0) + least(n, 28) * 1000 - 1)
                  // (least(n, 28) * 1000) * 1000 AS new_order
        FROM (
            SELECT *, least(available, wanted) AS given
            FROM (
                SELECT days.*, target_days, [o FOR o IN orders IF o.placed > d - 4] AS still_open,
                       stock + coalesce(list_sum([o.qty FOR o IN orders]), 0)::BIGINT AS total,
                       stock + coalesce(list_sum([o.qty FOR o IN orders IF o.placed <= d - 4]), 0)::BIGINT AS available
                FROM replay JOIN days
                  ON days.store_id = replay.store_id AND days.sku_id = replay.sku_id AND days.n = replay.n + 1
            )
        )
    )
)
SELECT store_id, sku_id, target_days, count(*) AS n_days, count(*) FILTER (ordered > 0) AS n_orders,
       (sum(served)::BIGINT * 0.001)::DECIMAL(22,3) AS served_qty,
       (sum(lost)::BIGINT * 0.001)::DECIMAL(22,3) AS lost_qty,
       count(*) FILTER (lost > 0) AS short_days, avg(stock) / 1000 AS avg_stock
FROM replay
WHERE n > 0
GROUP BY ALL
