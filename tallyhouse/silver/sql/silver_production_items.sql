WITH item AS (
    SELECT DISTINCT ON (manufacturing_order, manufacturing_order_item) manufacturing_order AS production_order,
        manufacturing_order_item AS order_item, as_number(total_quantity) AS planned_qty,
        as_number(goods_receipt_qty) AS goods_receipt_qty,
        as_erp_date(actual_delivery_date) AS actual_delivery_date
    FROM plant_orders WHERE entity_set = 'production_item' ORDER BY record_id DESC
)
SELECT production_order, order_item, material_number, plant, order_status, planned_qty, goods_receipt_qty,
    actual_delivery_date, if(planned_qty > 0, 100 * goods_receipt_qty / planned_qty, 0) AS yield_rate_pct,
    (actual_delivery_date - planned_end_date)::INTEGER AS schedule_variance_days,
    (actual_delivery_date > planned_end_date) IS TRUE AS is_late
FROM item JOIN silver_production_orders USING (production_order)
