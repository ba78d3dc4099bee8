SELECT 'silver_vendors' AS table_name,
    (SELECT count(DISTINCT record_id) FROM vendor_records WHERE entity_set = 'supplier') AS bronze_records,
    count(*) AS silver_rows, exact_sum(total_contract_value) AS figure_total FROM silver_vendors
UNION ALL
SELECT 'silver_info_records', (SELECT count(DISTINCT record_id) FROM vendor_records WHERE entity_set = 'info_record'),
    count(*), exact_sum(qty_numerator) FROM silver_info_records
UNION ALL
SELECT 'silver_material_documents', (SELECT count(DISTINCT record_id) FROM material_records WHERE entity_set = 'doc_item'),
    count(*), exact_sum(quantity) FROM silver_material_documents
UNION ALL
SELECT 'silver_inventory', (SELECT count(DISTINCT record_id) FROM material_records WHERE entity_set = 'stock'),
    count(*), exact_sum(available_qty) FROM silver_inventory
UNION ALL
SELECT 'silver_inspection_lots', (SELECT count(DISTINCT record_id) FROM inspection_records WHERE entity_set = 'lot'),
    count(*), exact_sum(number_of_defects) FROM silver_inspection_lots
UNION ALL
SELECT 'silver_production_orders', (SELECT count(DISTINCT record_id) FROM plant_orders WHERE entity_set = 'production'),
    count(*), exact_sum(confirmed_yield_qty) FROM silver_production_orders
UNION ALL
SELECT 'silver_production_items', (SELECT count(DISTINCT record_id) FROM plant_orders WHERE entity_set = 'production_item'),
    count(*), exact_sum(goods_receipt_qty) FROM silver_production_items
UNION ALL
SELECT 'silver_planned_orders', (SELECT count(DISTINCT record_id) FROM plant_orders WHERE entity_set = 'planned'),
    count(*), exact_sum(open_quantity) FROM silver_planned_orders
UNION ALL
SELECT 'silver_sales_orders', (SELECT count(DISTINCT record_id) FROM sales_records WHERE entity_set = 'item'),
    count(*), exact_sum(delivered_qty) FROM silver_sales_orders
