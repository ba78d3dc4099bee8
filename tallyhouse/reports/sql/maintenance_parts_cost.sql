WITH events AS (
    SELECT equipment, order_number, required_qty * component_price AS cost FROM silver_maintenance_components
    UNION ALL BY NAME
    SELECT technical_object AS equipment, is_completed, is_object_down FROM silver_maintenance_notifications
)
SELECT equipment, count(DISTINCT order_number) AS orders_with_parts, coalesce(exact_sum(cost), 0) AS parts_cost,
    count(is_completed) AS faults, count(*) FILTER (NOT is_completed) AS open_faults,
    count(*) FILTER (is_object_down) AS downtime_events
FROM events WHERE equipment <> '' GROUP BY ALL
