-- The product dimension after the newest good staged change of each SKU.
-- uses: staged_json_objects
WITH changes AS (
    SELECT nullif(trim(doc ->> 'sku_id', ' '), '') AS sku_id, doc ->> 'sku_name' AS sku_name,
           doc ->> 'category' AS category, doc ->> 'subcategory' AS subcategory,
           TRY_CAST(doc ->> 'unit_cost' AS DECIMAL(12,4)) AS unit_cost,
           TRY_CAST(doc ->> 'unit_price' AS DECIMAL(12,4)) AS unit_price
    FROM staged_json_objects
    WHERE kind = 'sku' AND good AND sku_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY sku_id ORDER BY landed_at DESC, file_name DESC, line_no DESC) = 1
),
differing AS (SELECT * FROM changes EXCEPT SELECT * FROM dim_sku)
SELECT *, CASE WHEN sku_id IN (SELECT sku_id FROM dim_sku) THEN 'updated' ELSE 'inserted' END AS outcome FROM differing
UNION ALL
SELECT *, 'unchanged' FROM dim_sku ANTI JOIN differing USING (sku_id)
