SELECT count(*) AS line_items, count(DISTINCT po_number) AS orders, count(DISTINCT vendor_id) AS vendors,
    count(DISTINCT material_group) AS material_groups, count(DISTINCT plant) AS plants,
    count(DISTINCT currency) AS currencies, count(*) FILTER (vendor_id = '') AS blank_vendor_items,
    min(po_creation_date) AS earliest_order, max(po_creation_date) AS latest_order,
    exact_sum(net_amount) AS total_net_amount, count(*) FILTER (is_fully_invoiced) AS fully_invoiced_items,
    count(*) FILTER (delivery_status = 'COMPLETED') AS completed_items,
    count(*) FILTER (delivery_status = 'OVERDUE') AS overdue_items,
    count(*) FILTER (delivery_status = 'PENDING') AS pending_items,
    count(*) FILTER (abs(order_qty * net_price) >= 1e25) AS unfit_amounts
FROM silver_purchase_orders
