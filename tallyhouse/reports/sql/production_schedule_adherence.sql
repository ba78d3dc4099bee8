SELECT plant, order_status, count(*) AS item_count, count(DISTINCT production_order) AS order_count,
    count(DISTINCT nullif(material_number, '')) AS materials, count(*) FILTER (is_late) AS late_items,
    avg(planned_qty) AS avg_planned_qty, avg(yield_rate_pct) AS avg_yield_rate,
    avg(schedule_variance_days) AS avg_schedule_variance_days
FROM silver_production_items GROUP BY ALL
