SELECT session_id, user_id, concat_ws(chr(10),
    'Preferred analyses: ' || nullif(array_to_string(preferred_analysis_types, ', '), ''),
    if(turn_count > 1, concat_ws(chr(10),
        'Turn: ' || turn_count, 'Analysis: ' || current_analysis_type, 'Vendor: ' || vendor_focus), NULL),
    'Recent conversation:', context_text) AS memory_prompt
FROM session_summaries
JOIN stream_session_context USING (session_id, turn_count)
JOIN session_prompt_context USING (session_id)
JOIN user_preferences USING (user_id)
