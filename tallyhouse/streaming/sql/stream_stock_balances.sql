WITH summed AS (
    SELECT material_number, plant, storage_location, count(*) AS movement_count,
        coalesce(exact_sum(if(movement_direction = 'INBOUND', quantity, 0)), 0) AS received_qty,
        coalesce(exact_sum(if(movement_direction = 'OUTBOUND', quantity, 0)), 0) AS issued_qty
    FROM silver_material_documents WHERE material_number IS NOT NULL AND plant IS NOT NULL GROUP BY ALL
)
SELECT *, (exact(received_qty) - exact(issued_qty))::DOUBLE AS stock_qty FROM summed
