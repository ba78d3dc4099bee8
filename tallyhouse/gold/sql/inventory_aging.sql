WITH moved AS (
    SELECT material_number, plant, max(posting_date) AS last_movement_date, count(*) AS total_movements,
        coalesce(exact_sum(if(movement_direction = 'INBOUND', quantity, 0)), 0) AS total_received,
        coalesce(exact_sum(if(movement_direction = 'OUTBOUND', quantity, 0)), 0) AS total_issued,
        (DATE '2026-07-01' - max(posting_date))::INTEGER AS idle
    FROM silver_material_documents GROUP BY ALL
), freight AS (
    SELECT plant_code AS plant, min(est_delivery_days) AS fastest, avg(est_delivery_days) AS usual
    FROM silver_logistics_rates GROUP BY ALL
)
SELECT material_number, plant, storage_location, base_unit, last_movement_date, total_movements, total_received,
    total_issued, idle AS days_since_last_movement,
    CASE WHEN idle > 180 THEN 'SLOW MOVING (>180 days)' WHEN idle > 90 THEN 'MEDIUM MOVING (90-180 days)'
        WHEN idle > 30 THEN 'ACTIVE (30-90 days)' ELSE 'FAST MOVING (<30 days)' END AS stock_aging_status,
    if(idle > 0 AND total_issued > 0, available_qty * idle / total_issued, NULL) AS estimated_days_of_stock,
    coalesce(fastest, 7) AS min_replenishment_days, coalesce(usual, 14) AS avg_replenishment_days
FROM silver_inventory LEFT JOIN moved USING (material_number, plant) LEFT JOIN freight USING (plant)
