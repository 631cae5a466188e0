-- Delivery rates per store, region and chain.
-- uses: otif_orderline
SELECT ['store', 'region', 'total'][1 + grouping(region) + grouping(store_id)] AS level, region, store_id,
       count(*) AS n_lines, avg(on_time) AS on_time_rate, avg(in_full) AS in_full_rate, avg(otif_flag) AS otif_rate
FROM otif_orderline LEFT JOIN dim_store USING (store_id)
GROUP BY ROLLUP (region, store_id)
