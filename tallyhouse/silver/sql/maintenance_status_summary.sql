SELECT order_status, plant, count(*) AS orders, count(DISTINCT equipment) AS equipment_count,
    count(DISTINCT year(creation_date)) AS years_covered,
    avg(planned_duration_days) AS avg_planned_duration_days
FROM silver_maintenance_orders GROUP BY ALL
