WITH counted AS (
    SELECT material_number, plant, exact_sum(coalesce(total_stock_qty, 0)) AS snapshot_qty
    FROM silver_inventory GROUP BY ALL
), moved AS (
    SELECT material_number, plant, exact_sum(current_stock_qty) AS movement_qty
    FROM silver_inventory_from_movements GROUP BY ALL
)
SELECT *, (exact(coalesce(snapshot_qty, 0)) - exact(coalesce(movement_qty, 0)))::DOUBLE AS difference_qty,
    CASE WHEN snapshot_qty IS NULL THEN 'NO SNAPSHOT' WHEN movement_qty IS NULL THEN 'NO MOVEMENTS'
        WHEN difference_qty = 0 THEN 'MATCHED' ELSE 'DIFFERENT' END AS reconciliation_status
FROM counted FULL JOIN moved USING (material_number, plant)
WHERE material_number <> '' AND plant <> ''
