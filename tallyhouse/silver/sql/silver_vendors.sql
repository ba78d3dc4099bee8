WITH part AS (
    SELECT DISTINCT ON (entity_set, main_key) * FROM current_vendor_records ORDER BY second_key NULLS FIRST
), known AS (
    SELECT DISTINCT supplier_id AS vendor_id FROM part WHERE entity_set IN ('supplier', 'vendor_master')
), signed AS (
    SELECT supplier_id AS vendor_id, count(*) AS contract_count,
        exact_sum(as_number(contract_value)) AS total_contract_value,
        min(as_iso_date(start_date)) AS earliest_contract_start,
        max(as_iso_date(end_date)) AS latest_contract_end, count(DISTINCT category) AS contract_categories
    FROM current_vendor_records WHERE entity_set = 'contract' GROUP BY ALL
)
SELECT vendor_id, coalesce(erp.supplier_full_name, erp.supplier_name, master.vendor_name) AS vendor_name,
    coalesce(site.city, master.city) AS city, coalesce(site.country, master.country) AS country,
    coalesce(master.payment_terms, firm.payment_terms, buyer.payment_terms) AS payment_terms,
    coalesce(master.currency, firm.currency, buyer.currency) AS currency, firm.company_code,
    buyer.purchasing_organization AS purchasing_org,
    as_whole(buyer.planned_delivery_days) AS planned_delivery_days, buyer.abc_classification,
    master.vendor_category, coalesce(master.is_active, NOT erp.is_deleted, true) AS is_active,
    erp.purchasing_is_blocked IS TRUE AS purchasing_blocked, erp.payment_is_blocked IS TRUE AS payment_blocked,
    signed.* EXCLUDE (vendor_id)
FROM known
LEFT JOIN signed USING (vendor_id)
LEFT JOIN part erp ON erp.supplier_id = vendor_id AND erp.entity_set = 'supplier'
LEFT JOIN part master ON master.supplier_id = vendor_id AND master.entity_set = 'vendor_master'
LEFT JOIN part site ON site.supplier_id = vendor_id AND site.entity_set = 'address'
LEFT JOIN part firm ON firm.supplier_id = vendor_id AND firm.entity_set = 'company'
LEFT JOIN part buyer ON buyer.supplier_id = vendor_id AND buyer.entity_set = 'purchasing_org'
