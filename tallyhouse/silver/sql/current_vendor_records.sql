WITH keyed AS (
    SELECT *,
        CASE entity_set WHEN 'contract' THEN contract_id WHEN 'info_record' THEN purchasing_info_record
            ELSE supplier_id END AS main_key,
        CASE entity_set WHEN 'company' THEN company_code
            WHEN 'purchasing_org' THEN purchasing_organization END AS second_key
    FROM vendor_records
)
SELECT DISTINCT ON (entity_set, main_key, second_key) * FROM keyed
WHERE main_key IS NOT NULL ORDER BY record_id DESC
