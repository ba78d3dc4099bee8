WITH marked AS (
    SELECT *, 1 = row_number() OVER (PARTITION BY material_number, plant
        ORDER BY list_position(['CRITICAL', 'HIGH', 'MEDIUM', 'LOW'], stockout_risk)) AS is_worst
    FROM aged_inventory_health
)
SELECT action_priority, stock_aging_status, count(*) AS positions, exact_sum(available_qty) AS total_available_qty,
    exact_sum(if(is_worst, planned_demand_qty, 0)) AS total_demand_qty,
    exact_sum(if(is_worst, open_po_inbound_qty, 0)) AS total_inbound_qty,
    count(*) FILTER (coverage_status = 'NOT COVERED') AS uncovered_positions
FROM marked GROUP BY ALL
