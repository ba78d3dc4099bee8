SELECT fiscal_year, fiscal_month, currency, count(DISTINCT cost_center) AS cost_centers,
    count(DISTINCT gl_account) AS gl_accounts, exact_sum(budget_amount) AS total_budget_local,
    exact_sum(budget_amount_usd) AS total_budget_usd
FROM silver_budget GROUP BY ALL
