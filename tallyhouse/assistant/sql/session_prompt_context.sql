WITH said AS (SELECT *, coalesce(message_text, '') AS words FROM tagged_messages)
SELECT session_id, list(left(words, 500) ORDER BY sent_at, message_id)[-5:] AS recent_messages,
    list(message_role ORDER BY sent_at, message_id)[-5:] AS recent_roles,
    array_to_string(list(if(message_role = 'user', 'User: ', 'Assistant: ') || left(words, 100) || '...'
        ORDER BY sent_at, message_id)[-3:], chr(10)) AS context_text
FROM said GROUP BY session_id
