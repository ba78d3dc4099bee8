SELECT record_id, cost_center, cost_center_name, gl_account, gl_description, fiscal_period,
    year(as_iso_date(fiscal_period || '-01'))::INTEGER AS fiscal_year,
    month(as_iso_date(fiscal_period || '-01'))::INTEGER AS fiscal_month,
    as_number(line.budget_amount) AS budget_amount, currency,
    to_cents(as_number(line.budget_amount) / usd_rate(upper(currency))) AS budget_amount_usd, plant, company_code
FROM bronze_budget_csv_ingest line
WHERE cost_center IS NOT NULL AND fiscal_period IS NOT NULL
