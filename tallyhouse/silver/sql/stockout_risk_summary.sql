SELECT stockout_risk, count(*) AS positions, count(DISTINCT material_number) AS materials,
    count(DISTINCT plant) AS plants, count(DISTINCT storage_location) AS storage_locations,
    exact_sum(unrestricted_qty) AS unrestricted_qty, exact_sum(quality_inspection_qty) AS quality_inspection_qty,
    exact_sum(blocked_qty) AS blocked_qty, exact_sum(total_stock_qty) AS total_stock_qty
FROM silver_inventory GROUP BY ROLLUP (stockout_risk) HAVING count(*) > 0
