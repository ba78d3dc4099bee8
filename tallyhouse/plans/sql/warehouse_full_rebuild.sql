WITH sizes (table_name, row_count) AS (
    SELECT 'silver_purchase_orders', count(*) FROM silver_purchase_orders
    UNION ALL SELECT 'silver_vendors', count(*) FROM silver_vendors
    UNION ALL SELECT 'silver_info_records', count(*) FROM silver_info_records
    UNION ALL SELECT 'silver_logistics_rates', count(*) FROM silver_logistics_rates
    UNION ALL SELECT 'silver_budget', count(*) FROM silver_budget
    UNION ALL SELECT 'silver_journal_entries', count(*) FROM silver_journal_entries
    UNION ALL SELECT 'silver_material_documents', count(*) FROM silver_material_documents
    UNION ALL SELECT 'silver_material_master', count(*) FROM silver_material_master
    UNION ALL SELECT 'silver_inventory', count(*) FROM silver_inventory
    UNION ALL SELECT 'silver_inventory_from_movements', count(*) FROM silver_inventory_from_movements
    UNION ALL SELECT 'silver_inspection_lots', count(*) FROM silver_inspection_lots
    UNION ALL SELECT 'silver_production_orders', count(*) FROM silver_production_orders
    UNION ALL SELECT 'silver_production_items', count(*) FROM silver_production_items
    UNION ALL SELECT 'silver_planned_orders', count(*) FROM silver_planned_orders
    UNION ALL SELECT 'silver_sales_orders', count(*) FROM silver_sales_orders
    UNION ALL SELECT 'silver_maintenance_notifications', count(*) FROM silver_maintenance_notifications
    UNION ALL SELECT 'silver_maintenance_orders', count(*) FROM silver_maintenance_orders
    UNION ALL SELECT 'silver_maintenance_components', count(*) FROM silver_maintenance_components
    UNION ALL SELECT 'gold_spend_analytics', count(*) FROM gold_spend_analytics
    UNION ALL SELECT 'gold_spend_pareto', count(*) FROM gold_spend_pareto
    UNION ALL SELECT 'gold_po_cycle_time', count(*) FROM gold_po_cycle_time
    UNION ALL SELECT 'gold_inventory_health', count(*) FROM gold_inventory_health
    UNION ALL SELECT 'gold_vendor_scorecard', count(*) FROM gold_vendor_scorecard
    UNION ALL SELECT 'gold_budget_vs_actuals', count(*) FROM gold_budget_vs_actuals
    UNION ALL SELECT 'gold_manufacturing_analytics', count(*) FROM gold_manufacturing_analytics
)
SELECT table_name, split_part(table_name, '_', 1) AS layer, row_count FROM sizes
