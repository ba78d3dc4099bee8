SELECT count(*) AS records, count(DISTINCT technical_object) AS technical_objects,
    count(DISTINCT plant) AS plants, count(*) FILTER (is_completed) AS completed,
    count(*) FILTER (is_object_down) AS downtime_events, avg(downtime_duration) AS avg_downtime,
    avg(resolution_days) AS avg_resolution_days
FROM silver_maintenance_notifications
