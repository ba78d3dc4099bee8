WITH summed AS (
    SELECT vendor_id, vendor_country, any_value(vendor_name) AS vendor_name,
        any_value(vendor_category) AS vendor_category, exact_sum(total_spend_usd) AS total_spend_usd
    FROM gold_spend_analytics mart WHERE mart.total_spend_usd > 0 GROUP BY ALL
)
SELECT *,
    row_number() OVER (ORDER BY total_spend_usd DESC, vendor_id, vendor_country NULLS FIRST)::INTEGER
        AS list_position
FROM summed QUALIFY list_position <= 20
