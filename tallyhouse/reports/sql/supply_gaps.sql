SELECT material_number, plant, order_status, production_order_count, total_sales_demand_qty, available_stock,
    planned_supply_qty, supply_demand_balance, stockout_risk
FROM gold_manufacturing_analytics WHERE supply_demand_balance < 0 AND available_stock <= 0
