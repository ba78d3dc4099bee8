SELECT vendor_id, vendor_name, vendor_score, delivery.on_time_delivery_pct, delivery.invoice_accuracy_pct,
    quality.lot_acceptance_rate_pct, quality.avg_defect_rate_pct, carrier_options,
    row_number() OVER (ORDER BY round(exact(vendor_score), 6), vendor_id)::INTEGER AS list_position
FROM gold_vendor_scorecard
LEFT JOIN vendor_delivery_metrics delivery USING (vendor_id)
LEFT JOIN vendor_quality_metrics quality USING (vendor_id)
WHERE vendor_tier IN ('APPROVED', 'UNDER REVIEW') QUALIFY list_position <= 10
