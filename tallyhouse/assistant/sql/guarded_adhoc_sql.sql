WITH outcome (statement_no, status, row_count) AS (VALUES
    (1, 'success', (SELECT count(*) FROM po_items)),
    (2, 'success', (SELECT count(*) FROM (SELECT DISTINCT plant FROM po_items))),
    (3, 'success', (SELECT count(*) FROM (SELECT DISTINCT supplier_id, cost_center FROM journal_entries))),
    (4, 'refused', NULL), (5, 'refused', NULL), (6, 'error', NULL)
)
SELECT *, if(row_count > 100, 100, row_count) AS returned_rows FROM outcome
