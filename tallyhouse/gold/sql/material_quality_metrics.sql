SELECT material_number, plant, count(*) AS quality_inspections, avg(defect_rate_pct) AS avg_defect_rate_pct,
    avg(quality_score) AS avg_quality_score, avg(if(is_accepted, 100, 0)) AS quality_acceptance_rate,
    count(vendor_id) AS inspection_lots_count,
    avg(defect_rate_pct) FILTER (vendor_id IS NOT NULL) AS avg_defect_rate,
    avg(if(is_accepted, 100, 0)) FILTER (vendor_id IS NOT NULL) AS acceptance_rate_pct
FROM silver_inspection_lots GROUP BY ALL
