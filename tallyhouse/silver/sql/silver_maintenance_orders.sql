WITH newest AS (
    SELECT body ->> 'MaintenanceOrder' AS order_number, arg_max(body, record_id) AS job
    FROM landed_json_lines WHERE folder = 'maint_order' AND order_number IS NOT NULL GROUP BY ALL
)
SELECT order_number, job ->> 'MaintenanceNotification' AS notification_number, job ->> 'Equipment' AS equipment,
    job ->> 'MaintenancePlant' AS plant, job ->> 'SystemStatusText' AS system_status,
    CASE WHEN contains(system_status, 'CLSD') THEN 'CLOSED' WHEN contains(system_status, 'TECO') THEN 'TECO'
        WHEN contains(system_status, 'CNF') THEN 'CONFIRMED' WHEN contains(system_status, 'REL') THEN 'RELEASED'
        WHEN contains(system_status, 'CRTD') THEN 'CREATED'
        ELSE coalesce(system_status, 'UNKNOWN') END AS order_status,
    as_erp_date(job ->> 'ScheduledBasicStartDate') AS scheduled_start_date,
    as_erp_date(job ->> 'ScheduledBasicEndDate') AS scheduled_end_date,
    as_erp_date(job ->> 'MaintOrderCreationDateTime') AS creation_date,
    (scheduled_end_date - scheduled_start_date)::INTEGER AS planned_duration_days
FROM newest
