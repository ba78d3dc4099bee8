WITH daily AS (
    SELECT material_number, plant, posting_date,
        coalesce(exact_sum(if(movement_direction = 'INBOUND', quantity, 0)), 0) AS received_qty,
        coalesce(exact_sum(if(movement_direction = 'OUTBOUND', quantity, 0)), 0) AS issued_qty
    FROM silver_material_documents
    WHERE movement_direction IN ('INBOUND', 'OUTBOUND') AND material_number <> '' AND plant <> ''
        AND posting_date IS NOT NULL
    GROUP BY ALL
)
SELECT *, (sum(exact(received_qty) - exact(issued_qty)) OVER by_day)::DOUBLE AS closing_qty,
    closing_qty <= 0 AS is_stockout,
    (lead(posting_date, 1, DATE '2026-07-01') OVER by_day - posting_date)::INTEGER AS days_held
FROM daily
WINDOW by_day AS (PARTITION BY material_number, plant ORDER BY posting_date)
