SELECT plant, procurement_category_desc, planning_status,
    CASE WHEN days_until_start < 0 THEN 'OVERDUE' WHEN days_until_start <= 7 THEN 'THIS WEEK'
        WHEN days_until_start <= 30 THEN 'THIS MONTH' WHEN days_until_start <= 90 THEN 'THIS QUARTER'
        ELSE 'FUTURE' END AS urgency_bucket,
    count(DISTINCT planned_order) AS planned_orders,
    count(DISTINCT nullif(material_number, '')) AS distinct_materials,
    count(DISTINCT nullif(fixed_supplier, '')) AS assigned_suppliers, exact_sum(total_quantity) AS total_quantity,
    exact_sum(open_quantity) AS total_open_quantity
FROM silver_planned_orders GROUP BY ALL
