WITH visits AS (
    SELECT user_id, session_id, max(sent_at) AS ended FROM tagged_messages GROUP BY ALL
), firsts AS (
    SELECT DISTINCT ON (user_id, analysis_type) * FROM tagged_messages
    WHERE analysis_type IS NOT NULL ORDER BY sent_at, message_id
), tastes AS (
    SELECT user_id, list(analysis_type ORDER BY sent_at, message_id) AS kinds FROM firsts GROUP BY ALL
)
SELECT user_id, coalesce(any_value(kinds), []) AS preferred_analysis_types, count(*) AS session_count,
    list(session_id ORDER BY ended DESC, session_id)[:10] AS recent_sessions
FROM visits LEFT JOIN tastes USING (user_id) GROUP BY user_id
