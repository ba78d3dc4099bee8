SELECT session_id, first(user_id ORDER BY sent_at, message_id) AS user_id, min(sent_at) AS started_at,
    count(*) AS turn_count, (epoch_us(max(sent_at)) - epoch_us(min(sent_at))) / 60e6 AS duration_minutes,
    left(first(message_text ORDER BY sent_at, message_id), 100) AS first_question,
    left(last(message_text ORDER BY sent_at, message_id), 100) AS last_response,
    count(*) >= 20 AS needs_summary, count(*) > 50 AS should_rotate
FROM tagged_messages GROUP BY session_id
