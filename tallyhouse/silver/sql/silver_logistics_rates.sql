SELECT body ->> 'shipment_id' AS shipment_id, body ->> 'carrier' AS carrier, body ->> 'service' AS service,
    body ->> 'vendor_id' AS vendor_id, body ->> 'plant_code' AS plant_code,
    as_number(body ->> 'rate_usd') AS rate_usd, as_whole(body ->> 'est_delivery_days') AS est_delivery_days,
    as_flag(json_extract(body, 'delivery_guaranteed')) AS delivery_guaranteed,
    as_iso_date(body ->> 'run_date') AS run_date
FROM landed_json_lines
WHERE folder = 'logistics' AND shipment_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY shipment_id, carrier, service ORDER BY run_date DESC NULLS LAST, record_id DESC) = 1
