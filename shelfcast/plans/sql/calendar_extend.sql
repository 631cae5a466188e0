-- The days that the calendar lacks between the first and the last day seen anywhere.
WITH seen AS (
    SELECT d FROM dim_date
    UNION ALL SELECT txn_ts::DATE FROM fact_sales_raw
    UNION ALL SELECT as_of_date FROM fact_inventory_raw
),
days AS (SELECT unnest(generate_series(min(d), max(d), INTERVAL 1 DAY))::DATE AS d FROM seen)
SELECT d, isodow(d)::INTEGER AS dow, day(d)::INTEGER AS dom, month(d)::INTEGER AS month, year(d)::INTEGER AS year,
       isodow(d) > 5 AS is_weekend, week(d)::INTEGER AS week_of_year, strftime(d, '%b') AS month_name,
       false AS is_holiday
FROM days ANTI JOIN dim_date USING (d)
