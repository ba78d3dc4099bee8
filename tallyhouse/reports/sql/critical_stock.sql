SELECT material_number, plant, storage_location, base_unit, available_qty, planned_demand_qty,
    open_po_inbound_qty, net_coverage_qty, action_priority, next_po_delivery_date
FROM gold_inventory_health
WHERE stockout_risk = 'CRITICAL' OR (stockout_risk = 'HIGH' AND open_po_inbound_qty = 0)
