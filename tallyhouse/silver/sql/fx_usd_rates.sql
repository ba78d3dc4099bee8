SELECT max(exchange_rate) FILTER (target_currency = 'INR') AS inr_per_usd,
    max(exchange_rate) FILTER (target_currency = 'EUR') AS eur_per_usd,
    max(exchange_rate) FILTER (target_currency = 'SAR') AS sar_per_usd
FROM fx_rates
WHERE base_currency = 'USD' AND exchange_rate > 0 AND isfinite(exchange_rate)
