-- Streams of snapshots and promotions end in the same table as the batch.
-- uses: inventory_position
SELECT * FROM inventory_position
