WITH newest AS (
    SELECT DISTINCT ON (planned_order, bom_item) *, as_number(total_quantity) AS wanted,
        as_erp_date(planned_start_date) AS begins
    FROM plant_orders WHERE entity_set = 'planned' AND planned_order IS NOT NULL ORDER BY record_id DESC
)
SELECT planned_order, bom_item, material AS material_number, plant, fixed_supplier, wanted AS total_quantity,
    exact(wanted - coalesce(as_number(goods_receipt_qty), 0))::DOUBLE AS open_quantity,
    if(is_firm, 'FIRM', if(is_convertible, 'CONVERTIBLE', 'PLANNED')) AS planning_status,
    CASE procurement_category WHEN 'E' THEN 'In-house Production' WHEN 'F' THEN 'External Procurement'
        WHEN 'X' THEN 'Both' ELSE coalesce(procurement_category, 'Unknown') END AS procurement_category_desc,
    begins AS planned_start_date, (as_erp_date(planned_end_date) - begins)::INTEGER AS planned_duration_days,
    (begins - DATE '2026-07-01')::INTEGER AS days_until_start
FROM newest
