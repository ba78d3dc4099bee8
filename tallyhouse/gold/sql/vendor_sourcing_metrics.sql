SELECT vendor_id, freight.*, offers.*, assigned.*
FROM silver_vendors vendor,
LATERAL (
    SELECT min(rate_usd) AS cheapest_shipping_usd, avg(rate_usd) AS avg_shipping_rate_usd,
        min(est_delivery_days) AS logistics_fastest_days, avg(est_delivery_days) AS avg_logistics_days,
        count(DISTINCT nullif(carrier, '')) AS carrier_options,
        count(*) FILTER (delivery_guaranteed) AS guaranteed_services
    FROM silver_logistics_rates WHERE vendor_id = vendor.vendor_id
) freight,
LATERAL (
    SELECT count(*) AS info_records_count,
        count(DISTINCT nullif(material_number, '')) AS materials_with_price_records,
        count(*) FILTER (is_regular_supplier) AS regular_supplier_records
    FROM silver_info_records WHERE vendor_id = vendor.vendor_id
) offers,
LATERAL (
    SELECT count(DISTINCT planned_order) AS assigned_planned_orders,
        coalesce(exact_sum(total_quantity), 0) AS total_planned_qty
    FROM silver_planned_orders WHERE nullif(fixed_supplier, '') = vendor.vendor_id
) assigned
