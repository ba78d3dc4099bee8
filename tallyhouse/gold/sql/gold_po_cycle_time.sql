WITH item AS (
    SELECT ordered.*, po_to_scheduled_days AS wait, coalesce(vendor_name, vendor_id) AS vendor_name
    FROM silver_purchase_orders ordered LEFT JOIN silver_vendors USING (vendor_id) WHERE wait IS NOT NULL
)
SELECT vendor_id, supplier_country, material_group, company_code, plant, purchasing_org, payment_terms,
    vendor_name, count(DISTINCT po_number) AS po_count, count(*) AS line_item_count,
    avg(wait) AS avg_po_to_delivery_days, min(wait) AS min_cycle_days, max(wait) AS max_cycle_days,
    quantile_cont(wait, 0.5) AS median_cycle_days, quantile_cont(wait, 0.9) AS p90_cycle_days,
    count(*) FILTER (wait < 8) AS within_7_days, count(*) FILTER (wait > 7 AND wait < 15) AS within_8_14_days,
    count(*) FILTER (wait > 14 AND wait < 31) AS within_15_30_days, count(*) FILTER (wait > 30) AS over_30_days,
    count(*) FILTER (delivery_status = 'COMPLETED') AS completed_items,
    count(*) FILTER (delivery_status = 'OVERDUE') AS overdue_items,
    count(*) FILTER (delivery_status = 'PENDING') AS pending_items,
    100 * overdue_items / line_item_count AS overdue_rate_pct,
    100 * completed_items / po_count AS on_time_delivery_pct,
    CASE WHEN sum(wait) < 7.05 * count(*) THEN 'FAST' WHEN sum(wait) < 14.05 * count(*) THEN 'STANDARD'
        WHEN sum(wait) < 30.05 * count(*) THEN 'SLOW' ELSE 'CRITICAL' END AS cycle_time_rating
FROM item GROUP BY 1, 2, 3, 4, 5, 6, 7, 8
