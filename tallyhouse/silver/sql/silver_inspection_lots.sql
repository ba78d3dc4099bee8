WITH newest AS (
    SELECT DISTINCT ON (entity_set, inspection_lot, if(entity_set = 'result', inspection_characteristic, '')) *,
        as_number(lot_quantity) AS size, as_number(quality_score) AS score
    FROM inspection_records WHERE inspection_lot IS NOT NULL ORDER BY record_id DESC
), decided AS (
    SELECT inspection_lot, usage_decision_valuation, score AS quality_score,
        usage_decision_valuation IS NOT DISTINCT FROM 'A' AS is_accepted,
        CASE WHEN score >= 90 THEN 'EXCELLENT' WHEN score >= 75 THEN 'GOOD' WHEN score >= 50 THEN 'ACCEPTABLE'
            WHEN score > 0 THEN 'POOR' ELSE 'NOT SCORED' END AS quality_grade
    FROM newest WHERE entity_set = 'decision'
), found AS (
    SELECT inspection_lot, sum(as_whole(number_of_defects))::BIGINT AS number_of_defects
    FROM newest WHERE entity_set = 'result' GROUP BY ALL
)
SELECT inspection_lot, material AS material_number, plant, supplier_id AS vendor_id, size AS lot_quantity,
    as_erp_date(created_on) AS created_date,
    if(size > 0, 100 * as_number(defective_quantity) / size, 0) AS defect_rate_pct,
    if(size > 0, 100 * as_number(scrap_quantity) / size, 0) AS scrap_rate_pct,
    if(size > 0, 100 * as_number(returned_quantity) / size, 0) AS return_rate_pct,
    (as_erp_date(end_date) - as_erp_date(start_date))::INTEGER AS inspection_duration_days,
    decided.* EXCLUDE (inspection_lot), found.number_of_defects
FROM newest LEFT JOIN decided USING (inspection_lot) LEFT JOIN found USING (inspection_lot)
WHERE entity_set = 'lot'
