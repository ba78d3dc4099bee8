SELECT message_id, session_id, analysis_type, vendor_focus, recommendation_snippet, table_queried
FROM tagged_messages WHERE message_role = 'assistant'
