SELECT spend_tier, count(*) AS vendors, exact_sum(total_spend_usd) AS total_spend_usd,
    max(cumulative_spend_pct) AS max_cumulative_pct
FROM gold_spend_pareto GROUP BY ALL
