WITH made AS (
    SELECT material_number, plant, order_status, count(*) AS orders, exact_sum(total_quantity) AS qty,
        avg(completion_pct) AS done, count(*) FILTER (is_overdue) AS overdue
    FROM silver_production_orders GROUP BY ALL
), asked AS (
    SELECT material_number, plant, exact_sum(requested_qty) AS qty, exact_sum(open_demand_qty) AS unmet,
        avg(fulfillment_rate_pct) AS met
    FROM silver_sales_orders WHERE is_active_order GROUP BY ALL
), held AS (
    SELECT material_number, plant, exact_sum(available_qty) AS qty,
        arg_min(stockout_risk, list_position(['CRITICAL', 'HIGH', 'MEDIUM', 'LOW'], stockout_risk)) AS worst
    FROM silver_inventory GROUP BY ALL
), proposed AS (
    SELECT material_number, plant, exact_sum(open_quantity) AS qty FROM silver_planned_orders GROUP BY ALL
)
SELECT material_number, plant, order_status, coalesce(orders, 0) AS production_order_count,
    coalesce(made.qty, 0) AS production_planned_qty, coalesce(done, 0) AS avg_production_completion,
    coalesce(overdue, 0) AS overdue_production_orders, coalesce(asked.qty, 0) AS total_sales_demand_qty,
    coalesce(unmet, 0) AS open_customer_demand, coalesce(met, 0) AS customer_fulfillment_rate,
    coalesce(held.qty, 0) AS available_stock, coalesce(worst, 'UNKNOWN') AS stockout_risk,
    coalesce(proposed.qty, 0) AS planned_supply_qty,
    (exact(available_stock) + exact(planned_supply_qty) - exact(open_customer_demand))::DOUBLE
        AS supply_demand_balance,
    if(supply_demand_balance >= 0, 'SUPPLY ADEQUATE', if(available_stock > 0, 'PARTIAL COVERAGE', 'SUPPLY GAP'))
        AS supply_demand_status
FROM made
FULL JOIN asked USING (material_number, plant)
LEFT JOIN held USING (material_number, plant)
LEFT JOIN proposed USING (material_number, plant)
