WITH outcome AS (
    SELECT po_number, po_item, item.vendor_id, order_qty, scheduled_delivery_date,
        exact_sum(CASE WHEN posting_date <= scheduled_delivery_date THEN
            CASE movement_type WHEN '101' THEN quantity WHEN '102' THEN -quantity WHEN '122' THEN -quantity END
        END) AS in_time,
        min(posting_date - scheduled_delivery_date) FILTER (movement_type = '101') AS delay
    FROM silver_purchase_orders item LEFT JOIN silver_material_documents USING (po_number, po_item)
    WHERE item.vendor_id <> '' AND order_qty > 0 AND scheduled_delivery_date < DATE '2026-07-01'
    GROUP BY ALL
)
SELECT vendor_id, date_trunc('month', scheduled_delivery_date)::DATE AS due_month, count(*) AS due_items,
    count(*) FILTER (in_time >= order_qty) AS otif_items, count(*) - count(delay) AS never_received_items,
    avg(if(in_time >= order_qty, 100, 0)) AS otif_pct, avg(delay) AS avg_delay_days
FROM outcome GROUP BY ALL
