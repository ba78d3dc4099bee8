WITH entries (mart, label, figure) AS (
    SELECT 'gold_spend_pareto', spend_tier, total_spend_usd FROM gold_spend_pareto
    UNION ALL SELECT 'gold_po_cycle_time', cycle_time_rating, po_count FROM gold_po_cycle_time
    UNION ALL SELECT 'gold_inventory_health', action_priority, available_qty FROM gold_inventory_health
    UNION ALL SELECT 'gold_vendor_scorecard', vendor_tier, total_spend_usd FROM gold_vendor_scorecard
    UNION ALL SELECT 'gold_budget_vs_actuals', budget_status, variance_usd FROM gold_budget_vs_actuals
    UNION ALL SELECT 'gold_manufacturing_analytics', supply_demand_status, open_customer_demand
    FROM gold_manufacturing_analytics
)
SELECT mart, label, count(*) AS row_count, exact_sum(figure) AS total FROM entries GROUP BY ALL
