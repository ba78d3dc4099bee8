SELECT count(*) AS vendors, count(DISTINCT country) AS countries, count(DISTINCT vendor_category) AS categories,
    count(*) FILTER (is_active) AS active_vendors, count(*) FILTER (purchasing_blocked) AS blocked_vendors,
    count(*) FILTER (contract_count > 0) AS vendors_with_contracts,
    exact_sum(total_contract_value) AS total_contract_value, avg(planned_delivery_days) AS avg_lead_time_days
FROM silver_vendors
