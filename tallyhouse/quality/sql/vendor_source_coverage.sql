WITH held AS (
    SELECT list(entity_set) AS sets FROM current_vendor_records WHERE supplier_id IS NOT NULL GROUP BY supplier_id
)
SELECT source_name, count(*) FILTER ('supplier' IN sets) AS suppliers,
    count(*) FILTER ('supplier' IN sets AND source_name IN sets) AS matched_suppliers,
    suppliers - matched_suppliers AS unmatched_suppliers,
    count(*) FILTER (source_name IN sets) - matched_suppliers AS orphan_ids
FROM unnest(['address', 'company', 'purchasing_org', 'vendor_master', 'contract']) sources (source_name)
LEFT JOIN held ON true
GROUP BY source_name
