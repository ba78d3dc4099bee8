SELECT vendor_id, vendor_name, vendor_category, country, total_inspection_lots, avg_defect_rate_pct,
    lot_acceptance_rate_pct, poor_lots, vendor_score, vendor_tier
FROM gold_vendor_scorecard
WHERE total_inspection_lots > 0
    AND (round(exact(lot_acceptance_rate_pct), 2) < 80 OR round(exact(avg_defect_rate_pct), 4) > 0.05)
