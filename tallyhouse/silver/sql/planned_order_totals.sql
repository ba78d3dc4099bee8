SELECT count(*) AS records, count(DISTINCT material_number) AS materials, count(DISTINCT plant) AS plants,
    count(*) FILTER (planning_status = 'FIRM') AS firm_orders,
    count(*) FILTER (days_until_start <= 7) AS starting_within_week, avg(total_quantity) AS avg_quantity,
    avg(planned_duration_days) AS avg_duration_days
FROM silver_planned_orders
