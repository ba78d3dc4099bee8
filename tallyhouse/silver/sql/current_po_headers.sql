SELECT * FROM po_headers WHERE purchase_order IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY purchase_order ORDER BY record_id DESC) = 1
