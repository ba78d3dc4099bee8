WITH quoted AS (
    SELECT DISTINCT ON (po_number, po_item) po_number, po_item, currency, po_date, net_amount, rate_date,
        if(upper(currency) = 'USD', 1, exchange_rate) AS exchange_rate
    FROM silver_purchase_orders
    LEFT JOIN fx_rates ON base_currency = 'USD' AND target_currency = nullif(upper(currency), 'USD')
        AND rate_date <= po_date AND exchange_rate > 0 AND isfinite(exchange_rate)
    ORDER BY rate_date DESC, record_id DESC
)
SELECT *, net_amount / exchange_rate AS net_amount_usd FROM quoted
