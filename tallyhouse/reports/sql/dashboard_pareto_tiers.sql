WITH tiers AS (
    SELECT spend_tier, count(DISTINCT vendor_id) AS vendor_count, exact_sum(total_spend_usd) AS total_spend_usd,
        avg(avg_on_time_delivery_pct) AS avg_on_time_delivery_pct
    FROM gold_spend_pareto mart WHERE mart.total_spend_usd > 0 GROUP BY ALL
)
SELECT *, 100 * total_spend_usd / sum(total_spend_usd) OVER () AS percentage_of_total_spend FROM tiers
