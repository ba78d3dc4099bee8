SELECT vendor_id, vendor_country, vendor_name, spend_rank, total_spend_usd, spend_pct_of_total,
    cumulative_spend_pct, spend_tier
FROM gold_spend_pareto WHERE total_spend_usd > 0
