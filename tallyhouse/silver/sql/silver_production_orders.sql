WITH newest AS (
    SELECT DISTINCT ON (manufacturing_order) *, as_number(total_quantity) AS wanted,
        as_number(confirmed_yield_qty) AS made, as_erp_date(planned_end_date) AS due
    FROM plant_orders WHERE entity_set = 'production' AND manufacturing_order IS NOT NULL ORDER BY record_id DESC
)
SELECT manufacturing_order AS production_order, material AS material_number, plant, wanted AS total_quantity,
    made AS confirmed_yield_qty, if(wanted > 0, 100 * made / wanted, 0) AS completion_pct,
    CASE 'X' WHEN order_is_closed THEN 'CLOSED' WHEN order_is_technically_completed THEN 'TECO'
        WHEN order_is_confirmed THEN 'CONFIRMED' WHEN order_is_delivered THEN 'DELIVERED'
        WHEN order_is_partially_delivered THEN 'PARTIALLY DELIVERED' WHEN order_is_released THEN 'RELEASED'
        WHEN order_is_created THEN 'CREATED' ELSE 'UNKNOWN' END AS order_status,
    as_erp_date(creation_date) AS creation_date, due AS planned_end_date,
    (due - as_erp_date(planned_start_date))::INTEGER AS planned_duration_days,
    (as_erp_date(scheduled_end_date) - due)::INTEGER AS schedule_vs_plan_variance,
    (due - DATE '2026-07-01')::INTEGER AS days_until_planned_end,
    (days_until_planned_end < 0 AND order_status NOT IN ('CLOSED', 'TECO')) IS TRUE AS is_overdue
FROM newest
WHERE ('X' IN (order_is_deleted, order_is_marked_for_deletion)) IS NOT TRUE
