-- Delivery rates per store and month, against the month before.
-- uses: otif_orderline
WITH months AS (
    SELECT store_id, date_trunc('month', promised_date)::DATE AS month, count(*) AS n_lines,
           avg(on_time) AS on_time_rate, avg(in_full) AS in_full_rate, avg(otif_flag) AS otif_rate
    FROM otif_orderline
    GROUP BY ALL
)
SELECT this.*, 100 * (this.otif_rate - earlier.otif_rate) AS otif_points_change
FROM months this
LEFT JOIN months earlier
       ON earlier.store_id IS NOT DISTINCT FROM this.store_id AND earlier.month = this.month - INTERVAL 1 MONTH
