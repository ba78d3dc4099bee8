WITH lines AS (
    SELECT DISTINCT ON (purchasing_document, purchasing_document_item, schedule_line) *
    FROM po_schedule_lines ORDER BY record_id DESC
), agreed AS (
    SELECT purchasing_document AS purchase_order, purchasing_document_item AS purchase_order_item,
        min(as_erp_date(delivery_date)) AS due, exact_sum(as_number(order_quantity)) AS scheduled_qty,
        exact_sum(as_number(committed_quantity)) AS committed_qty
    FROM lines GROUP BY ALL
)
SELECT purchase_order AS po_number, purchase_order_item AS po_item, supplier_id AS vendor_id, company_code,
    purchasing_organization AS purchasing_org, document_currency AS currency, payment_terms,
    address_country AS supplier_country, as_erp_date(creation_date) AS po_creation_date,
    as_erp_date(purchase_order_date) AS po_date, material AS material_number, material_group, plant, item_text,
    as_number(order_quantity) AS order_qty, as_number(net_price_amount) AS net_price, net_amount,
    is_completely_delivered AS is_fully_received, is_finally_invoiced AS is_fully_invoiced,
    due AS scheduled_delivery_date, scheduled_qty, committed_qty,
    (due - po_date)::INTEGER AS po_to_scheduled_days,
    CASE WHEN is_completely_delivered THEN 'COMPLETED' WHEN is_completely_delivered IS NULL THEN 'UNKNOWN'
        WHEN due < DATE '2026-07-01' THEN 'OVERDUE' ELSE 'PENDING' END AS delivery_status
FROM current_po_items
JOIN current_po_headers USING (purchase_order)
LEFT JOIN agreed USING (purchase_order, purchase_order_item)
WHERE supplier_id IS NOT NULL
