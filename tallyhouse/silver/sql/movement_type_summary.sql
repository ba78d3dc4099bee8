-- The ERP's movement types.
WITH meaning (movement_type, description) AS (VALUES
    ('101', 'GR for Purchase Order'), ('102', 'GR Reversal for PO'), ('103', 'GR into Blocked Stock'),
    ('122', 'Return Delivery to Vendor'), ('201', 'GI for Cost Center'), ('261', 'GI for Production Order'),
    ('301', 'Transfer Plant to Plant'), ('311', 'Transfer Storage Location'),
    ('501', 'Receipt without Reference'), ('551', 'Scrapping'), ('601', 'GI for Sales Order Delivery'),
    ('641', 'Transfer to Own Stock')
)
SELECT movement_type, coalesce(description, movement_type, 'Unknown') AS movement_description,
    movement_direction, count(*) AS movement_count,
    count(DISTINCT nullif(material_number, '')) AS distinct_materials,
    count(DISTINCT nullif(plant, '')) AS distinct_plants, exact_sum(quantity) AS total_quantity
FROM silver_material_documents LEFT JOIN meaning USING (movement_type)
GROUP BY ALL
