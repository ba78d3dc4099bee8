SELECT material_number, plant, order_status, avg_production_completion, overdue_production_orders,
    supply_demand_balance, supply_demand_status, customer_fulfillment_rate, open_customer_demand,
    coalesce(COLUMNS(['avg_defect_rate_pct', 'avg_quality_score']), 0)
FROM gold_manufacturing_analytics LEFT JOIN material_quality_metrics USING (material_number, plant)
