WITH loads (load_number, cutoff) AS (
    VALUES (1, TIMESTAMP '2026-01-01'), (2, TIMESTAMP 'infinity')
), head AS (
    SELECT DISTINCT ON (load_number, purchase_order) * FROM po_headers JOIN loads ON landed_at < cutoff
    ORDER BY record_id DESC
), item AS (
    SELECT DISTINCT ON (load_number, purchase_order, purchase_order_item) *
    FROM po_items JOIN loads ON landed_at < cutoff WHERE purchase_order_item IS NOT NULL ORDER BY record_id DESC
)
SELECT load_number, supplier_id AS vendor_id, document_currency AS currency,
    date_trunc('month', as_erp_date(creation_date))::DATE AS spend_month,
    count(DISTINCT purchase_order) AS po_count, count(*) AS line_item_count,
    sum(exact(as_number(order_quantity)) * exact(as_number(net_price_amount)))::VARCHAR::DOUBLE AS total_spend
FROM item JOIN head USING (load_number, purchase_order)
WHERE supplier_id <> '' AND spend_month IS NOT NULL
GROUP BY ALL
