SELECT section, metric, value::DOUBLE AS value
FROM (VALUES
    ('spend', 'total_spend_usd', (SELECT coalesce(exact_sum(total_spend_usd), 0) FROM gold_spend_analytics)),
    ('spend', 'vendor_count', (SELECT count(*) FROM dashboard_top_vendors)),
    ('vendor_pareto', 'top_vendors_80pct',
        (SELECT count(*) FROM gold_spend_pareto WHERE total_spend_usd > 0 AND cumulative_spend_pct <= 80)),
    ('inventory', 'total_materials', (SELECT count(*) FROM gold_inventory_health)),
    ('inventory', 'critical_items_count',
        (SELECT count(*) FROM gold_inventory_health WHERE stockout_risk = 'CRITICAL')),
    ('inventory', 'at_risk_items_count',
        (SELECT count(*) FROM gold_inventory_health WHERE stockout_risk = 'HIGH')),
    ('manufacturing', 'avg_production_completion',
        (SELECT avg(avg_production_completion) FROM gold_manufacturing_analytics)),
    ('manufacturing', 'fulfillment_rate',
        (SELECT avg(customer_fulfillment_rate) FROM gold_manufacturing_analytics)),
    ('po_cycle', 'avg_cycle_days_overall', (SELECT avg(avg_po_to_delivery_days) FROM dashboard_cycle_times)),
    ('po_cycle', 'median_cycle_days_overall', (SELECT median(median_cycle_days) FROM dashboard_cycle_times))
) figures (section, metric, value)
