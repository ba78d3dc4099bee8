SELECT purchase_order AS po_number, purchase_order_item AS po_item, supplier_id AS vendor_id,
    document_currency AS currency, net_amount, is_completely_delivered AS is_fully_received,
    item.record_id AS item_record_id, head.record_id AS header_record_id
FROM current_po_items item JOIN current_po_headers head USING (purchase_order) WHERE supplier_id IS NOT NULL
