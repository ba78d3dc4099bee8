WITH scored AS (
    SELECT *,
        list_dot_product([0.30, 0.20, 0.25, 0.15]::DOUBLE[], [
            coalesce(on_time_delivery_pct, 50), coalesce(invoice_accuracy_pct, 50),
            coalesce(lot_acceptance_rate_pct, 50), 100 * (1 - least(1, coalesce(avg_defect_rate_pct, 0)))
        ]) + 2 * least(5, carrier_options) AS vendor_score,
        round(exact(vendor_score), 1) AS shown
    FROM silver_vendors
    JOIN vendor_sourcing_metrics USING (vendor_id)
    LEFT JOIN vendor_delivery_metrics USING (vendor_id)
    LEFT JOIN vendor_quality_metrics USING (vendor_id)
)
SELECT vendor_id, vendor_name, vendor_category, country, coalesce(total_pos, 0) AS total_pos,
    coalesce(total_spend_usd, 0) AS total_spend_usd,
    coalesce(COLUMNS(['on_time_delivery_pct', 'invoice_accuracy_pct', 'total_inspection_lots']), 0),
    coalesce(lot_acceptance_rate_pct, 0) AS lot_acceptance_rate_pct,
    coalesce(COLUMNS(['avg_defect_rate_pct', 'poor_lots']), 0), carrier_options, vendor_score,
    CASE WHEN shown < 50 THEN 'UNDER REVIEW' WHEN shown < 70 THEN 'APPROVED' WHEN shown < 85 THEN 'PREFERRED'
        ELSE 'STRATEGIC' END AS vendor_tier
FROM scored
