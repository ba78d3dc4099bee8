SELECT count(*) AS records, count(DISTINCT material_number) AS materials,
    count(DISTINCT material_group) AS material_groups, count(DISTINCT vendor_id) AS vendors,
    count(*) FILTER (is_regular_supplier) AS regular_supplier_records,
    count(*) FILTER (is_active) AS active_records
FROM silver_info_records
