-- Streams of till lines and snapshots end in the same table as the batch.
-- uses: stockout_daily
SELECT * FROM stockout_daily
