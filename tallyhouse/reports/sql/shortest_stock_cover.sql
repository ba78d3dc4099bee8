SELECT material_number, plant, storage_location, base_unit, available_qty, stockout_risk,
    estimated_days_of_stock, avg_replenishment_days,
    row_number() OVER (ORDER BY round(estimated_days_of_stock, 6), material_number, plant,
        storage_location NULLS FIRST, base_unit NULLS FIRST)::INTEGER AS list_position
FROM aged_inventory_health WHERE available_qty > 0 AND estimated_days_of_stock IS NOT NULL QUALIFY list_position <= 20
