-- Series and daily revenue per store and present risk.
-- uses: present_needs
SELECT store_id, risk, count(*) AS n_series, count(*) FILTER (on_order <= 0) AS n_unordered,
       min(cover_days) AS min_cover_days, sum(demand * coalesce(unit_price, 0)) AS daily_revenue
FROM present_needs LEFT JOIN dim_sku USING (sku_id)
GROUP BY ALL
