-- A stream of till lines ends in the same features as the batch.
-- uses: demand_features
SELECT * FROM demand_features
