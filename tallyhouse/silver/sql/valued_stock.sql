WITH valued AS (
    SELECT [material_number, plant, storage_location, base_unit, cost_center] AS place,
        max(company_currency) AS currency, count(DISTINCT nullif(company_currency, '')) AS currency_count,
        count(DISTINCT nullif(vendor_id, '')) AS distinct_vendors,
        avg(amount_company_currency / usd_rate(company_currency) / nullif(quantity, 0)) AS avg_unit_value_usd
    FROM silver_material_documents GROUP BY 1
)
SELECT * EXCLUDE (place), current_stock_qty * coalesce(avg_unit_value_usd, 0) AS stock_value_usd
FROM silver_inventory_from_movements
JOIN valued ON place IS NOT DISTINCT FROM [material_number, plant, storage_location, base_unit, cost_center]
