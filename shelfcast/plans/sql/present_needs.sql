-- Each series' last cover row of the year's last week, with its shortfall and surplus in whole units.
-- uses: recent_demand, days_of_cover
SELECT days_of_cover.*, units, n,
       ceil((14 * units - n * (days_of_cover.on_hand + days_of_cover.on_order))::DOUBLE / n)::BIGINT AS shortfall,
       floor((n * days_of_cover.on_hand - 30 * units)::DOUBLE / n)::BIGINT AS surplus
FROM days_of_cover JOIN recent_demand USING (d, store_id, sku_id)
WHERE d BETWEEN DATE '2025-01-25' AND DATE '2025-01-31'
QUALIFY d = max(d) OVER (PARTITION BY store_id, sku_id)
