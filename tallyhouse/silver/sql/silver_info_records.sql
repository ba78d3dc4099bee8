SELECT purchasing_info_record AS info_record, supplier_id AS vendor_id, material AS material_number,
    material_group, is_regular_supplier, as_number(qty_numerator) AS qty_numerator,
    as_number(qty_denominator) AS qty_denominator, as_erp_date(availability_start_date) AS availability_start,
    as_erp_date(availability_end_date) AS availability_end, as_erp_date(creation_date) AS creation_date,
    coalesce(availability_end >= DATE '2026-07-01', true) AS is_active
FROM current_vendor_records
WHERE entity_set = 'info_record' AND is_deleted IS NOT TRUE
