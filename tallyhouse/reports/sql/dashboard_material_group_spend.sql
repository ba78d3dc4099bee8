WITH summed AS (
    SELECT material_group, sum(exact(total_spend_usd)) AS spend FROM gold_spend_analytics GROUP BY ALL
)
SELECT material_group, spend::DOUBLE AS total_spend_usd,
    if(sum(spend) OVER () > 0, 100 * spend / sum(spend) OVER (), 0) AS percentage_of_total
FROM summed
