SELECT vendor_name, vendor_country, vendor_category, sum(overdue_items)::BIGINT AS total_overdue,
    sum(po_count)::BIGINT AS total_pos, avg(on_time_delivery_pct) AS avg_on_time_pct
FROM gold_spend_analytics GROUP BY ALL HAVING total_overdue > 0
