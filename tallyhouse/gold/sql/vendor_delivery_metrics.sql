WITH measured AS (
    SELECT vendor_id, count(DISTINCT po_number) AS total_pos, count(*) AS total_line_items,
        count(DISTINCT nullif(plant, '')) AS plants_supplied, avg(po_to_scheduled_days) AS avg_delivery_days,
        quantile_cont(po_to_scheduled_days, 0.5) AS median_delivery_days,
        100 * count(*) FILTER (is_fully_received) / total_pos AS on_time_delivery_pct,
        100 * count(*) FILTER (is_fully_invoiced) / total_pos AS invoice_accuracy_pct,
        avg(if(delivery_status = 'OVERDUE', 100, 0)) AS overdue_rate_pct,
        coalesce(exact_sum(net_amount), 0) AS spend, max(currency) AS last_currency
    FROM silver_purchase_orders GROUP BY vendor_id
)
SELECT * EXCLUDE (spend, last_currency), to_cents(spend / usd_rate(last_currency)) AS total_spend_usd
FROM measured
