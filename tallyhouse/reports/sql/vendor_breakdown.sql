WITH segments AS (
    SELECT country, vendor_category, abc_classification, count(*) AS vendor_count,
        avg(planned_delivery_days) AS avg_lead_time_days, exact_sum(total_contract_value) AS total_contract_value
    FROM silver_vendors GROUP BY ALL
)
SELECT *, row_number() OVER (ORDER BY total_contract_value DESC NULLS LAST, country NULLS FIRST,
    vendor_category NULLS FIRST, abc_classification NULLS FIRST)::INTEGER AS list_position
FROM segments QUALIFY list_position <= 20
