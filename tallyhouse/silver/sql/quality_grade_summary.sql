SELECT quality_grade, count(*) AS lots, count(DISTINCT vendor_id) AS vendors,
    avg(defect_rate_pct) AS avg_defect_rate_pct, avg(quality_score) AS avg_quality_score,
    count(*) FILTER (is_accepted) AS accepted_lots, 100 * accepted_lots / lots AS acceptance_rate_pct
FROM silver_inspection_lots GROUP BY quality_grade
