SELECT cycle_time_rating, count(*) AS group_count, avg(avg_po_to_delivery_days) AS avg_days,
    sum(po_count)::BIGINT AS total_pos, avg(on_time_delivery_pct) AS avg_on_time_pct,
    sum(overdue_items)::BIGINT AS overdue_items
FROM gold_po_cycle_time GROUP BY ALL
