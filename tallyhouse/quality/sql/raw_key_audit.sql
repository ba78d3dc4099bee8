WITH raw_rows (table_name, record_id, landed_at, record_key, has_key) AS (
    SELECT 'po_headers', record_id, landed_at, [purchase_order], purchase_order IS NOT NULL FROM po_headers
    UNION ALL
    SELECT 'po_items', record_id, landed_at, [purchase_order, purchase_order_item],
        (purchase_order || purchase_order_item) IS NOT NULL
    FROM po_items
    UNION ALL
    SELECT 'po_schedule_lines', record_id, landed_at,
        [purchasing_document, purchasing_document_item, schedule_line], purchasing_document IS NOT NULL
    FROM po_schedule_lines
    UNION ALL
    SELECT 'journal_entries', record_id, landed_at,
        [company_code, fiscal_year, accounting_document, ledger_gl_line_item],
        (accounting_document || ledger_gl_line_item) IS NOT NULL
    FROM journal_entries
), judged AS (
    SELECT table_name,
        CASE WHEN row_number() OVER (PARTITION BY table_name, record_id) > 1 THEN 'repeated'
            WHEN NOT has_key THEN 'keyless' WHEN record_id < max(record_id) OVER same_key THEN 'superseded'
            ELSE 'current' END AS fate,
        landed_at < max(landed_at) OVER same_key AS was_overtaken
    FROM raw_rows WINDOW same_key AS (PARTITION BY table_name, record_key)
)
SELECT table_name, count(fate) AS total_rows, count(*) FILTER (fate = 'repeated') AS repeated_rows,
    count(*) FILTER (fate = 'keyless') AS keyless_rows, count(*) FILTER (fate = 'superseded') AS superseded_rows,
    count(*) FILTER (fate = 'current') AS current_records,
    count(*) FILTER (fate = 'current' AND was_overtaken) AS late_stale_keys
FROM unnest(['po_headers', 'po_items', 'po_schedule_lines', 'journal_entries']) audited (table_name)
LEFT JOIN judged USING (table_name)
GROUP BY ALL
