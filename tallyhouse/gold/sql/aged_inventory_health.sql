SELECT health.*, aging.* EXCLUDE (material_number, plant, storage_location, base_unit)
FROM gold_inventory_health health
JOIN inventory_aging aging ON health.material_number = aging.material_number AND health.plant = aging.plant
    AND health.storage_location IS NOT DISTINCT FROM aging.storage_location
    AND health.base_unit IS NOT DISTINCT FROM aging.base_unit
