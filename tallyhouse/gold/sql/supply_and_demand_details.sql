WITH planned AS (
    SELECT material_number, plant, count(DISTINCT planned_order) AS planned_order_count,
        min(planned_start_date) AS next_planned_start, min(planned_start_date) AS next_requirement_date
    FROM silver_planned_orders GROUP BY ALL
), sold AS (
    SELECT material_number, plant, count(DISTINCT sales_order) AS sales_order_count,
        coalesce(exact_sum(delivered_qty), 0) AS total_delivered_to_customers
    FROM silver_sales_orders WHERE is_active_order GROUP BY ALL
), held AS (
    SELECT material_number, plant, exact_sum(unrestricted_qty) AS unrestricted_stock
    FROM silver_inventory GROUP BY ALL
)
SELECT * FROM planned JOIN sold USING (material_number, plant) JOIN held USING (material_number, plant)
