WITH pairs AS (
    SELECT vendor_id, material_group, count(*) AS info_records,
        count(DISTINCT nullif(material_number, '')) AS materials_covered,
        count(*) FILTER (is_regular_supplier) AS regular_supplier_records,
        count(*) FILTER (is_active) AS active_records, min(availability_start) AS earliest_availability,
        max(availability_end) AS latest_availability, max(creation_date) AS latest_creation
    FROM silver_info_records GROUP BY ALL
)
SELECT *,
    row_number() OVER (ORDER BY info_records DESC, vendor_id NULLS FIRST, material_group NULLS FIRST)::INTEGER
        AS list_position
FROM pairs QUALIFY list_position <= 20
