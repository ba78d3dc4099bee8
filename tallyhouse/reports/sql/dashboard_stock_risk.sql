SELECT material_number, plant, storage_location, base_unit, total_stock_qty, available_qty, stockout_risk,
    list_position(['LOW', 'MEDIUM', 'HIGH', 'CRITICAL'], stockout_risk) AS risk_score, open_po_inbound_qty,
    coverage_status, days_since_last_movement, avg_replenishment_days
FROM aged_inventory_health
