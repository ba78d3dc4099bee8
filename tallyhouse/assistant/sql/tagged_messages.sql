SELECT DISTINCT *, if(message_role = 'assistant', lower(message_text), NULL) AS reply,
    CASE WHEN regexp_matches(reply, 'consolidat(e|ion)') THEN 'consolidation'
        WHEN contains(reply, 'spend') THEN 'spend_analysis'
        WHEN regexp_matches(reply, 'inventory|reorder') THEN 'inventory' END AS analysis_type,
    if(contains(reply, 'vendor'), regexp_extract_all(message_text, 'VND-\d+')[1], NULL) AS vendor_focus,
    if(contains(reply, 'recommend'), left(message_text, 200), NULL) AS recommendation_snippet,
    if(message_role = 'assistant', flatten([
        [mart FOR mart IN ['vendor_scorecard', 'spend_analytics', 'inventory_health'] IF contains(tool, mart)]
        FOR tool IN list_reverse(tool_names)])[1], NULL) AS table_queried
FROM agent_messages
