WITH raw_rows (source_table, entity_set, record_id) AS (
    SELECT 'vendor_records', entity_set, record_id FROM vendor_records
    UNION ALL SELECT 'material_records', entity_set, record_id FROM material_records
    UNION ALL SELECT 'inspection_records', entity_set, record_id FROM inspection_records
    UNION ALL SELECT 'plant_orders', entity_set, record_id FROM plant_orders
    UNION ALL SELECT 'sales_records', entity_set, record_id FROM sales_records
), sizes AS (
    SELECT source_table, entity_set, count(*) AS row_count, count(DISTINCT record_id) AS distinct_records
    FROM raw_rows GROUP BY ALL
    UNION ALL SELECT 'po_headers', NULL, count(*), count(DISTINCT record_id) FROM po_headers
    UNION ALL SELECT 'po_items', NULL, count(*), count(DISTINCT record_id) FROM po_items
    UNION ALL SELECT 'po_schedule_lines', NULL, count(*), count(DISTINCT record_id) FROM po_schedule_lines
    UNION ALL SELECT 'journal_entries', NULL, count(*), count(DISTINCT record_id) FROM journal_entries
    UNION ALL SELECT 'fx_rates', NULL, count(*), count(DISTINCT record_id) FROM fx_rates
    UNION ALL SELECT 'landing_lines', NULL, count(*), count(DISTINCT record_id) FROM landing_lines
)
SELECT *, rank() OVER (ORDER BY row_count DESC)::INTEGER AS size_rank FROM sizes
