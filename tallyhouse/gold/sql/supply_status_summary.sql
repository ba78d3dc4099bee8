WITH marked AS (
    SELECT *, row_number() OVER (PARTITION BY material_number, plant, open_customer_demand) = 1 AS is_first
    FROM gold_manufacturing_analytics
)
SELECT supply_demand_status, stockout_risk, count(*) FILTER (is_first) AS material_plants,
    exact_sum(production_planned_qty) AS total_planned_production,
    exact_sum(if(is_first, open_customer_demand, 0)) AS total_open_demand,
    exact_sum(if(is_first, available_stock, 0)) AS total_available_stock,
    sum(overdue_production_orders)::BIGINT AS overdue_orders
FROM marked GROUP BY ALL
