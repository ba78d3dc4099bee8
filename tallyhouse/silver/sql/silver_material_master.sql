WITH mix AS (
    SELECT material_number, plant, base_unit, count(DISTINCT material_doc) AS total_movements,
        min(posting_date) AS first_seen_date, max(posting_date) AS last_seen_date,
        count(DISTINCT nullif(vendor_id, '')) AS supplier_count,
        count(DISTINCT nullif(cost_center, '')) AS cost_center_count,
        count(*) FILTER (movement_type IN ('101', '102')) AS po_receipt_movements,
        count(*) FILTER (movement_type = '261') AS production_movements,
        count(*) FILTER (movement_type = '201') AS cost_center_movements,
        count(*) FILTER (movement_type = '551') AS scrap_movements, list(movement_type) AS seen
    FROM silver_material_documents GROUP BY ALL
)
SELECT * EXCLUDE (seen),
    CASE WHEN '261' IN seen THEN if(list_has_any(seen, ['101', '102']), 'RAW MATERIAL', 'PRODUCTION INPUT')
        WHEN list_has_any(seen, ['601', '641']) THEN 'FINISHED GOODS'
        WHEN '201' IN seen THEN 'CONSUMABLE' ELSE 'GENERAL' END AS derived_material_type
FROM mix
