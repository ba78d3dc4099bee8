WITH RECURSIVE firm AS (
    SELECT supplier_id AS vendor_id,
        nullif(upper(trim(COLUMNS(['vat_registration', 'tax_number_1', 'corporate_group']), ' ')), '')
    FROM current_vendor_records WHERE entity_set = 'supplier'
), link AS MATERIALIZED (
    SELECT one.vendor_id AS member, other.vendor_id AS neighbour
    FROM firm one JOIN firm other ON one.vat_registration = other.vat_registration
        OR one.tax_number_1 = other.tax_number_1 OR one.corporate_group = other.corporate_group
), reach (vendor_id, member) AS (
    SELECT vendor_id, vendor_id FROM firm
    UNION
    SELECT vendor_id, neighbour FROM reach JOIN link USING (member)
)
SELECT vendor_id, min(member) AS family_id, count(*) AS family_size FROM reach GROUP BY ALL
