WITH counted AS (
    SELECT vendor_id, any_value(vendor_name) AS vendor_name, count(DISTINCT mart.po_count) AS po_count,
        count(*) AS line_item_count, sum(mart.po_count)::BIGINT AS total_pos,
        sum(mart.line_item_count)::BIGINT AS total_line_items, avg(avg_po_value_usd) AS avg_po_value_usd
    FROM gold_spend_analytics mart WHERE mart.avg_po_value_usd > 0 GROUP BY vendor_id
)
SELECT *, row_number() OVER (ORDER BY po_count DESC, vendor_id)::INTEGER AS list_position
FROM counted QUALIFY list_position <= 20
