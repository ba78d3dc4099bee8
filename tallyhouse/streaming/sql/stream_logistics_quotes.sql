SELECT shipment_id, count(*) OVER (PARTITION BY shipment_id) AS priced_quotes, carrier, service, rate_usd,
    est_delivery_days, run_date
FROM silver_logistics_rates WHERE rate_usd > 0
QUALIFY row_number() OVER (
    PARTITION BY shipment_id ORDER BY rate_usd, carrier NULLS FIRST, service NULLS FIRST) = 1
