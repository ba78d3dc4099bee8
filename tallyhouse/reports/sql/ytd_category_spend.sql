WITH pairs AS (
    SELECT material_group, vendor_id, vendor_name, exact_sum(total_spend_usd) AS ytd_spend_usd,
        sum(line_item_count)::BIGINT AS line_items
    FROM gold_spend_analytics WHERE year(spend_month) = 2026 GROUP BY ALL
)
SELECT *, ytd_spend_usd / line_items AS avg_item_value_usd,
    row_number() OVER (ORDER BY ytd_spend_usd DESC NULLS LAST, material_group NULLS FIRST, vendor_id)::INTEGER
        AS list_position
FROM pairs QUALIFY list_position <= 20
