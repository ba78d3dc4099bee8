WITH moved AS (
    SELECT *, if(movement_direction = 'INBOUND', coalesce(quantity, 0), 0) AS qty_in,
        if(movement_direction = 'OUTBOUND', coalesce(quantity, 0), 0) AS qty_out
    FROM silver_material_documents WHERE material_number IS NOT NULL AND plant IS NOT NULL
), netted AS (
    SELECT material_number, plant, storage_location, base_unit, cost_center,
        exact_sum(qty_in - qty_out) AS current_stock_qty, exact_sum(qty_in) AS total_received_qty,
        exact_sum(qty_out) AS total_issued_qty, exact_sum(if(movement_type = '551', qty_out, 0)) AS scrapped_qty,
        count(DISTINCT material_doc) AS movement_count,
        (DATE '2026-07-01' - max(posting_date))::INTEGER AS days_since_last_movement,
        avg(amount_company_currency / nullif(quantity, 0)) AS avg_unit_value
    FROM moved GROUP BY ALL
)
SELECT *, current_stock_qty * coalesce(avg_unit_value, 0) AS estimated_stock_value,
    if(current_stock_qty > 0, total_issued_qty / current_stock_qty, NULL) AS stock_turnover_ratio,
    CASE WHEN current_stock_qty <= 0 THEN 'ZERO/NEGATIVE' WHEN days_since_last_movement > 180 THEN 'SLOW MOVING'
        WHEN days_since_last_movement > 90 THEN 'MEDIUM MOVING' ELSE 'ACTIVE' END AS stock_activity_status,
    CASE WHEN current_stock_qty <= 0 THEN 'CRITICAL'
        WHEN 10 * exact(current_stock_qty) <= exact(total_received_qty) THEN 'HIGH'
        WHEN 4 * exact(current_stock_qty) <= exact(total_received_qty) THEN 'MEDIUM'
        ELSE 'LOW' END AS stockout_risk
FROM netted
