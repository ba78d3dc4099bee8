WITH shown AS (SELECT *, round(exact(avg_po_to_delivery_days), 1) AS wait FROM gold_po_cycle_time)
SELECT vendor_id, supplier_country, material_group, company_code, plant, purchasing_org, payment_terms,
    vendor_name, avg_po_to_delivery_days, median_cycle_days, p90_cycle_days, within_7_days, within_8_14_days,
    within_15_30_days, over_30_days,
    CASE WHEN wait <= 7 THEN 'Excellent' WHEN wait <= 14 THEN 'Good' WHEN wait <= 30 THEN 'Fair'
        ELSE 'Poor' END AS display_rating,
    rank() OVER (ORDER BY line_item_count DESC) AS volume_rank
FROM shown WHERE wait >= 0
