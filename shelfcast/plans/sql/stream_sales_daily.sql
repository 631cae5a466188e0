-- A stream of till lines ends in the same table as the batch.
-- uses: sales_daily
SELECT * FROM sales_daily
