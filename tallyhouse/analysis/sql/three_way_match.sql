WITH arrived AS (
    SELECT po_number, po_item, exact_sum(if(movement_type = '101', quantity, -quantity)) AS qty
    FROM silver_material_documents WHERE movement_type IN ('101', '102', '122') GROUP BY ALL
), billed AS (
    SELECT po_number, po_item, count(*) AS lines, exact_sum(if(debit_credit = 'H', -quantity, quantity)) AS qty,
        exact_sum(signed_amount_transaction) AS amount
    FROM silver_journal_entries GROUP BY ALL
)
SELECT po_number, po_item, vendor_id, order_qty, net_price, coalesce(arrived.qty, 0) AS received_qty,
    coalesce(lines, 0) AS invoice_lines, coalesce(billed.qty, 0) AS invoiced_qty,
    coalesce(amount, 0) AS invoiced_amount,
    CASE WHEN invoice_lines = 0 THEN 'NOT INVOICED' WHEN invoiced_qty > received_qty THEN 'OVERBILLED'
        WHEN net_price IS NULL THEN 'NO PRICE'
        WHEN 50 * abs(exact(invoiced_amount) - exact(invoiced_qty) * exact(net_price))
            > abs(exact(invoiced_qty) * exact(net_price)) THEN 'PRICE VARIANCE'
        WHEN invoiced_qty < received_qty THEN 'UNDERBILLED' ELSE 'MATCHED' END AS match_status
FROM silver_purchase_orders
LEFT JOIN arrived USING (po_number, po_item)
LEFT JOIN billed USING (po_number, po_item)
