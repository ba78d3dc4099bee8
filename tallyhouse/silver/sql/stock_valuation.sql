SELECT material_number, plant, storage_location, base_unit, cost_center, current_stock_qty, estimated_stock_value,
    currency, currency_count, distinct_vendors, avg_unit_value_usd, stock_value_usd
FROM valued_stock
