SELECT session_id, user_id, turn_count, duration_minutes,
    coalesce(current_analysis_type, 'Not specified') AS current_analysis_type,
    coalesce(vendor_focus, 'Multiple vendors') AS vendor_focus,
    coalesce(last_table_queried, 'Various') AS last_table_queried
FROM session_summaries JOIN stream_session_context USING (session_id, turn_count) WHERE needs_summary
