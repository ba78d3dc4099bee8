SELECT vendor_tier, count(*) AS vendors, avg(vendor_score) AS avg_score,
    avg(on_time_delivery_pct) AS avg_on_time_pct, avg(lot_acceptance_rate_pct) AS avg_acceptance_pct,
    exact_sum(total_spend_usd) AS total_spend_usd
FROM gold_vendor_scorecard GROUP BY ALL
