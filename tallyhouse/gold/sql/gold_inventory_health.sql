WITH needed AS (
    SELECT material_number, plant, exact_sum(open_quantity) AS qty FROM silver_planned_orders GROUP BY ALL
), coming AS (
    SELECT material_number, plant, exact_sum(order_qty - coalesce(scheduled_qty, 0)) AS qty,
        count(DISTINCT po_number) AS open_po_count, min(scheduled_delivery_date) AS next_po_delivery_date
    FROM silver_purchase_orders WHERE NOT is_fully_received GROUP BY ALL
)
SELECT material_number, plant, storage_location, base_unit, total_stock_qty, available_qty, stockout_risk,
    coalesce(needed.qty, 0) AS planned_demand_qty, coalesce(coming.qty, 0) AS open_po_inbound_qty,
    open_po_count, next_po_delivery_date,
    (exact(available_qty) + exact(open_po_inbound_qty) - exact(planned_demand_qty))::DOUBLE AS net_coverage_qty,
    if(net_coverage_qty >= 0, 'COVERED', if(available_qty > 0, 'PARTIALLY COVERED', 'NOT COVERED'))
        AS coverage_status,
    CASE stockout_risk
        WHEN 'CRITICAL' THEN if(open_po_inbound_qty = 0, 'URGENT ACTION REQUIRED', 'CRITICAL - SUPPLY INCOMING')
        WHEN 'HIGH' THEN if(open_po_inbound_qty = 0, 'HIGH RISK - NO SUPPLY', 'HIGH RISK - MONITOR')
        ELSE stockout_risk || ' RISK' END AS action_priority
FROM silver_inventory
LEFT JOIN needed USING (material_number, plant)
LEFT JOIN coming USING (material_number, plant)
