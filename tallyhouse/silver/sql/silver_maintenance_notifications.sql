WITH newest AS (
    SELECT body ->> 'MaintenanceNotification' AS notification_number, arg_max(body, record_id) AS note
    FROM landed_json_lines WHERE folder = 'maint_notification' AND notification_number IS NOT NULL GROUP BY ALL
)
SELECT notification_number, note ->> 'TechnicalObject' AS technical_object, note ->> 'MaintenancePlant' AS plant,
    note ->> 'NotificationText' AS notification_text,
    as_flag(json_extract(note, 'MaintenanceObjectIsDown')) AS is_object_down,
    as_number(note ->> 'MaintObjectDowntimeDuration') AS downtime_duration,
    note ->> 'MaintObjDowntimeDurationUnit' AS downtime_unit,
    as_erp_date(note ->> 'NotificationCreationDate') AS creation_date,
    as_erp_date(note ->> 'NotificationCompletionDate') AS completion_date,
    (completion_date - creation_date)::INTEGER AS resolution_days, completion_date IS NOT NULL AS is_completed,
    coalesce(MAP {'1': 'VERY HIGH', '2': 'HIGH', '3': 'MEDIUM', '4': 'LOW'}[note ->> 'MaintPriority'],
        note ->> 'MaintPriorityDesc', 'UNCLASSIFIED') AS priority_level
FROM newest
WHERE as_flag(json_extract(note, 'IsDeleted')) IS NOT TRUE
