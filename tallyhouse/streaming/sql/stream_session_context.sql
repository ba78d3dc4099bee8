SELECT session_id, count(*) AS turn_count, max(sent_at) AS last_activity,
    arg_max(analysis_type, (sent_at, message_id)) AS current_analysis_type,
    arg_max(vendor_focus, (sent_at, message_id)) AS vendor_focus,
    arg_max(table_queried, (sent_at, message_id)) AS last_table_queried,
    count(recommendation_snippet) AS insight_count
FROM tagged_messages GROUP BY session_id
