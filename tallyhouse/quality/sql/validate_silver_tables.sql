WITH entries (table_name, material, plant, dated, quantity) AS (
    SELECT 'silver_purchase_orders', material_number, plant, po_creation_date, order_qty
    FROM silver_purchase_orders
    UNION ALL SELECT 'silver_material_documents', material_number, plant, posting_date, quantity
    FROM silver_material_documents
    UNION ALL SELECT 'silver_inventory', material_number, plant, snapshot_date, total_stock_qty
    FROM silver_inventory
    UNION ALL SELECT 'silver_inspection_lots', material_number, plant, created_date, lot_quantity
    FROM silver_inspection_lots
    UNION ALL SELECT 'silver_production_orders', material_number, plant, creation_date, total_quantity
    FROM silver_production_orders
    UNION ALL SELECT 'silver_planned_orders', material_number, plant, planned_start_date, total_quantity
    FROM silver_planned_orders
    UNION ALL SELECT 'silver_sales_orders', material_number, plant, creation_date, requested_qty
    FROM silver_sales_orders
)
SELECT table_name, count(entries.table_name) AS records, count(DISTINCT material) AS materials,
    count(DISTINCT plant) AS plants, min(dated) AS earliest_date, max(dated) AS latest_date,
    records - count(dated) AS undated_records, exact_sum(quantity) AS total_quantity
FROM unnest(['silver_purchase_orders', 'silver_material_documents', 'silver_inventory', 'silver_inspection_lots',
    'silver_production_orders', 'silver_planned_orders', 'silver_sales_orders']) checked (table_name)
LEFT JOIN entries USING (table_name)
GROUP BY table_name
