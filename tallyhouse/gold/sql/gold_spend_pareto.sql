WITH per_vendor AS (
    SELECT vendor_id, vendor_country, any_value(vendor_name) AS vendor_name,
        any_value(vendor_category) AS vendor_category, sum(round(100 * total_spend_usd)::BIGINT) AS cents,
        sum(po_count) AS orders, sum(line_item_count) AS items, avg(on_time_delivery_pct) AS on_time
    FROM gold_spend_analytics GROUP BY ALL
)
SELECT vendor_id, vendor_country, vendor_name, vendor_category,
    rank() OVER (ORDER BY cents DESC NULLS LAST) AS spend_rank, cents / 100 AS total_spend_usd,
    orders::BIGINT AS total_pos, items::BIGINT AS total_line_items, on_time AS avg_on_time_delivery_pct,
    100 * cents / nullif(sum(cents) OVER (), 0) AS spend_pct_of_total,
    100 * sum(cents) OVER falling / nullif(sum(cents) OVER (), 0) AS cumulative_spend_pct,
    if(cumulative_spend_pct <= 80, 'TOP 80%', 'TAIL SPEND') AS spend_tier
FROM per_vendor
WINDOW falling AS (ORDER BY cents DESC NULLS LAST, vendor_id, vendor_country NULLS FIRST)
