WITH spots AS (
    SELECT vendor_id, material_number, plant, quality_grade, count(*) AS inspection_lots,
        count(*) FILTER (is_accepted) AS accepted_lots, count(*) FILTER (is_accepted IS NOT TRUE) AS rejected_lots,
        avg(if(is_accepted, 100, 0)) AS acceptance_rate_pct, avg(defect_rate_pct) AS avg_defect_rate,
        avg(quality_score) AS avg_quality_score
    FROM silver_inspection_lots WHERE vendor_id IS NOT NULL GROUP BY ALL
)
SELECT *, row_number() OVER (ORDER BY round(exact(avg_defect_rate), 4) DESC NULLS LAST, vendor_id,
    material_number NULLS FIRST, plant NULLS FIRST, quality_grade NULLS FIRST)::INTEGER AS list_position
FROM spots QUALIFY list_position <= 20
