WITH grouped AS (
    SELECT vendor_id, supplier_country, payment_terms AS po_payment_terms, material_group, company_code,
        purchasing_org, plant, currency AS original_currency,
        date_trunc('month', po_creation_date)::DATE AS spend_month, count(DISTINCT po_number) AS orders,
        exact_sum(net_amount) AS spend, count(net_amount) AS priced, list(delivery_status) AS statuses,
        count(*) FILTER (is_fully_invoiced) AS invoiced
    FROM silver_purchase_orders WHERE po_creation_date IS NOT NULL AND vendor_id <> '' GROUP BY ALL
)
SELECT grouped.* EXCLUDE (orders, spend, priced, statuses, invoiced),
    coalesce(vendor_name, vendor_id) AS vendor_name, coalesce(vendor_category, 'Unknown') AS vendor_category,
    coalesce(country, supplier_country) AS vendor_country,
    coalesce(payment_terms, po_payment_terms) AS payment_terms, orders AS po_count,
    len(statuses) AS line_item_count, to_cents(spend) AS total_spend_original_currency,
    to_cents(spend / usd_rate(original_currency)) AS total_spend_usd,
    spend / usd_rate(original_currency) / priced AS avg_po_value_usd,
    len([s FOR s IN statuses IF s = 'COMPLETED']) AS completed_items,
    len([s FOR s IN statuses IF s = 'OVERDUE']) AS overdue_items,
    len([s FOR s IN statuses IF s = 'PENDING']) AS pending_items, invoiced AS fully_invoiced_pos,
    100 * completed_items / orders AS on_time_delivery_pct
FROM grouped LEFT JOIN silver_vendors USING (vendor_id)
