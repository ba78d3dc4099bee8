SELECT order_status, plant, count(*) AS orders, count(DISTINCT material_number) AS materials,
    exact_sum(total_quantity) AS total_planned_qty, exact_sum(confirmed_yield_qty) AS total_confirmed_qty,
    avg(completion_pct) AS avg_completion_pct, count(*) FILTER (is_overdue) AS overdue_orders,
    avg(planned_duration_days) AS avg_planned_duration_days
FROM silver_production_orders GROUP BY ALL
