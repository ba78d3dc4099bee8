WITH this_year AS (
    SELECT vendor_id, exact_sum(total_spend_usd) AS ytd_spend_usd, sum(line_item_count)::BIGINT AS items
    FROM gold_spend_analytics WHERE year(spend_month) = 2026 GROUP BY ALL
)
SELECT vendor_id, vendor_name, vendor_category, vendor_score, vendor_tier,
    rank() OVER (ORDER BY round(exact(vendor_score), 6) DESC) AS score_rank,
    round(exact(vendor_score), 1) < 70 AS is_low_performer, ytd_spend_usd, coalesce(items, 0) AS ytd_line_items
FROM gold_vendor_scorecard LEFT JOIN this_year USING (vendor_id)
