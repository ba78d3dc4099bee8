WITH terms AS (
    SELECT supplier_id, as_iso_date(start_date) AS begins, as_iso_date(end_date) AS ends
    FROM current_vendor_records WHERE entity_set = 'contract'
), item AS (
    SELECT vendor_id, po_date, net_amount / usd_rate(currency) AS usd,
        NOT EXISTS (SELECT 1 FROM terms
            WHERE supplier_id = vendor_id AND po_date BETWEEN begins AND coalesce(ends, po_date)) AS is_uncovered
    FROM silver_purchase_orders WHERE vendor_id <> '' AND po_date IS NOT NULL
)
SELECT vendor_id, year(po_date)::INTEGER AS order_year, count(*) AS line_items,
    count(*) FILTER (is_uncovered) AS off_contract_items,
    coalesce(round(sum(exact(usd)), 2), 0)::DOUBLE AS spend_usd,
    coalesce(round(sum(exact(usd)) FILTER (is_uncovered), 2), 0)::DOUBLE AS off_contract_usd,
    if(spend_usd > 0, 100 * off_contract_usd / spend_usd, NULL) AS off_contract_pct
FROM item GROUP BY 1, 2
