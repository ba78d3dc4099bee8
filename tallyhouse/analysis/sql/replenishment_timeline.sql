WITH flows AS (
    SELECT material_number, plant, scheduled_delivery_date AS due, exact(item.order_qty) - exact(received_qty) AS qty,
        true AS comes_in
    FROM silver_purchase_orders item JOIN three_way_match USING (po_number, po_item)
    WHERE delivery_status IN ('PENDING', 'OVERDUE')
    UNION ALL
    SELECT material_number, plant, planned_start_date, exact(open_quantity), false FROM silver_planned_orders
), days AS (
    SELECT material_number, plant, greatest(due, DATE '2026-07-01') AS due_date, sum(if(comes_in, qty, 0)) AS coming,
        sum(if(comes_in, 0, qty)) AS going
    FROM flows WHERE qty > 0 AND due IS NOT NULL AND material_number <> '' AND plant <> '' GROUP BY ALL
), stocked AS (
    SELECT material_number, plant, sum(exact(available_qty)) AS held FROM silver_inventory GROUP BY ALL
), projected AS (
    SELECT material_number, plant, due_date, coalesce(held, 0)::DOUBLE AS opening_qty, coming::DOUBLE AS inbound_qty,
        going::DOUBLE AS demand_qty, (coalesce(held, 0) + sum(coming - going) OVER so_far)::DOUBLE AS projected_qty
    FROM days LEFT JOIN stocked USING (material_number, plant)
    WINDOW so_far AS (PARTITION BY material_number, plant ORDER BY due_date)
)
SELECT *, min(due_date) FILTER (projected_qty < 0) OVER (PARTITION BY material_number, plant) AS first_shortage_date
FROM projected
