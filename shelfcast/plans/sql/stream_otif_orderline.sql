-- A stream of order lines ends in the same table as the batch.
-- uses: otif_orderline
SELECT * FROM otif_orderline
