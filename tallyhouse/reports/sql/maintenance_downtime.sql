SELECT plant, priority_level, downtime_unit, count(*) AS notification_count,
    count(*) FILTER (is_object_down) AS downtime_events, count(completion_date) AS completed_notifications,
    count(*) - count(completion_date) AS open_notifications, exact_sum(downtime_duration) AS total_downtime,
    avg(resolution_days) AS avg_resolution_days
FROM silver_maintenance_notifications GROUP BY ALL
