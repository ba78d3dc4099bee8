WITH item AS (
    SELECT DISTINCT ON (material_document, material_document_year, material_document_item) *
    FROM material_records WHERE entity_set = 'doc_item' AND material_document IS NOT NULL ORDER BY record_id DESC
), head AS (
    SELECT DISTINCT ON (material_document, material_document_year) material_document, material_document_year,
        as_erp_date(posting_date) AS posted, as_erp_date(document_date) AS written
    FROM material_records WHERE entity_set = 'doc_header' ORDER BY record_id DESC
)
SELECT material_document AS material_doc, material_document_year AS doc_year,
    material_document_item AS doc_item, material AS material_number, plant, storage_location, base_unit,
    goods_movement_type AS movement_type,
    CASE WHEN movement_type IN ('101', '103', '501', '641') THEN 'INBOUND'
        WHEN movement_type IN ('102', '122', '201', '261', '551', '601') THEN 'OUTBOUND'
        WHEN movement_type IN ('301', '311') THEN 'TRANSFER' ELSE 'OTHER' END AS movement_direction,
    as_number(quantity) AS quantity, as_number(amount) AS amount_company_currency, company_currency,
    purchase_order AS po_number, purchase_order_item AS po_item, manufacturing_order AS production_order,
    supplier_id AS vendor_id, cost_center, posted AS posting_date, written AS document_date
FROM item LEFT JOIN head USING (material_document, material_document_year)
WHERE is_cancelled IS NOT TRUE
