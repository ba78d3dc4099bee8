SELECT material_number, plant, order_status, overdue_production_orders, avg_production_completion,
    customer_fulfillment_rate,
    row_number() OVER (ORDER BY overdue_production_orders DESC, material_number NULLS FIRST, plant NULLS FIRST,
        order_status)::INTEGER AS list_position
FROM gold_manufacturing_analytics WHERE overdue_production_orders > 0 QUALIFY list_position <= 20
