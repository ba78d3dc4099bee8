SELECT count(*) AS quotes, count(DISTINCT vendor_id) AS vendors, count(DISTINCT carrier) AS carriers,
    count(DISTINCT service) AS services, count(*) FILTER (delivery_guaranteed) AS guaranteed_quotes,
    avg(rate_usd) AS avg_rate_usd, min(rate_usd) AS min_rate_usd
FROM silver_logistics_rates
