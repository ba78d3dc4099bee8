WITH stocked AS (
    SELECT material_number, plant, coalesce(exact_sum(total_stock_qty), 0) AS total_stock_qty,
        exact_sum(available_qty) AS available_qty,
        arg_min(stockout_risk, list_position(['CRITICAL', 'HIGH', 'MEDIUM', 'LOW'], stockout_risk)) AS stockout_risk
    FROM silver_inventory GROUP BY ALL
), issued AS (
    SELECT material_number, plant, exact_sum(quantity) AS total FROM silver_material_documents
    WHERE movement_type IN ('201', '261', '601') AND posting_date BETWEEN '2025-07-01' AND '2026-06-30' GROUP BY ALL
), aged AS (
    SELECT DISTINCT material_number, plant, days_since_last_movement, avg_replenishment_days FROM inventory_aging
)
SELECT stocked.*, coalesce(total, 0) / 12 AS avg_monthly_consumption, days_since_last_movement, avg_replenishment_days,
    coalesce(total, 0) * avg_replenishment_days / 365 AS reorder_point,
    CASE WHEN stockout_risk = 'CRITICAL' AND available_qty < round(reorder_point, 6) THEN 'URGENT_REPLENISH'
        WHEN total_stock_qty > coalesce(total, 0) THEN 'REDUCE_STOCK'
        WHEN days_since_last_movement > 365 THEN 'REVIEW_OBSOLETE' ELSE 'MONITOR' END AS action_type,
    CASE WHEN stockout_risk = 'CRITICAL' THEN 'Urgent: Material at critical stock level'
        WHEN available_qty < round(reorder_point, 6) THEN 'High: Below reorder point'
        WHEN days_since_last_movement > 365 THEN 'Review: No movement for 1+ year'
        ELSE 'Monitor: Status OK' END AS recommended_action
FROM stocked JOIN aged USING (material_number, plant) LEFT JOIN issued USING (material_number, plant)
