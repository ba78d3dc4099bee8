WITH latest AS (
    SELECT * FROM (SELECT DISTINCT * FROM agent_messages)
    QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY sent_at DESC, message_id DESC) <= 50
)
SELECT message_id, session_id,
    row_number() OVER (PARTITION BY session_id ORDER BY sent_at, message_id)::INTEGER AS history_position,
    count(*) OVER (PARTITION BY session_id) AS message_count, message_role, sent_at, message_text, tool_names
FROM latest
