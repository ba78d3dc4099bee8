SELECT *, (exact(as_number(order_quantity)) * exact(as_number(net_price_amount)))::VARCHAR::DOUBLE AS net_amount
FROM po_items WHERE purchase_order IS NOT NULL AND purchase_order_item IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY purchase_order, purchase_order_item ORDER BY record_id DESC) = 1
