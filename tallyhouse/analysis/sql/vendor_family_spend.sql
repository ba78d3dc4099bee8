WITH member AS (
    SELECT coalesce(family_id, vendor_id) AS family, vendor_id, exact_sum(total_spend_usd) AS usd,
        sum(line_item_count) AS items
    FROM gold_spend_analytics LEFT JOIN vendor_families USING (vendor_id) GROUP BY ALL
)
SELECT family AS family_id, count(*) AS vendors_ordered_from, sum(items)::BIGINT AS line_items,
    exact_sum(usd) AS total_spend_usd, max(usd) AS largest_vendor_spend_usd
FROM member GROUP BY ALL
