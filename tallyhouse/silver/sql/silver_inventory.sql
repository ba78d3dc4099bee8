WITH batches AS (
    SELECT DISTINCT ON (material, plant, storage_location, batch, inventory_stock_type) *,
        as_number(quantity) AS qty
    FROM material_records
    WHERE entity_set = 'stock' AND material IS NOT NULL AND plant IS NOT NULL ORDER BY record_id DESC
), positions AS (
    SELECT material AS material_number, plant, storage_location, base_unit,
        coalesce(exact_sum(if(inventory_stock_type = '01', qty, 0)), 0) AS unrestricted_qty,
        coalesce(exact_sum(if(inventory_stock_type = '02', qty, 0)), 0) AS quality_inspection_qty,
        coalesce(exact_sum(if(inventory_stock_type = '03', qty, 0)), 0) AS blocked_qty,
        exact_sum(qty) AS total_stock_qty,
        coalesce(exact_sum(if(inventory_stock_type IN ('01', '02'), qty, 0)), 0) AS available_qty,
        count(inventory_stock_type) FILTER (qty > 0) AS active_stock_types,
        count(DISTINCT nullif(batch, '')) FILTER (qty > 0) AS batch_count
    FROM batches GROUP BY ALL
)
SELECT *,
    CASE WHEN unrestricted_qty <= 0 THEN 'CRITICAL'
        WHEN 5 * exact(unrestricted_qty) <= exact(total_stock_qty) THEN 'HIGH'
        WHEN 2 * exact(unrestricted_qty) <= exact(total_stock_qty) THEN 'MEDIUM' ELSE 'LOW' END AS stockout_risk,
    quality_inspection_qty > unrestricted_qty AS quality_hold_exceeds_free, DATE '2026-07-01' AS snapshot_date
FROM positions
