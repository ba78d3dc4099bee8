SELECT vendor_id, count(*) AS total_inspection_lots, avg(defect_rate_pct) AS avg_defect_rate_pct,
    avg(scrap_rate_pct) AS avg_scrap_rate_pct, avg(return_rate_pct) AS avg_return_rate_pct,
    avg(quality_score) AS avg_quality_score, avg(if(is_accepted, 100, 0)) AS lot_acceptance_rate_pct,
    count(*) FILTER (quality_grade = 'EXCELLENT') AS excellent_lots,
    count(*) FILTER (quality_grade = 'POOR') AS poor_lots,
    arg_max(quality_grade, coalesce(quality_score, 0)) AS best_quality_grade
FROM silver_inspection_lots WHERE vendor_id IS NOT NULL GROUP BY ALL
