SELECT cost_center, cost_center_name, fiscal_year, exact_sum(budget_amount_usd) AS total_budget_usd,
    exact_sum(actual_amount_usd) AS total_actual_usd, exact_sum(variance_usd) AS total_variance_usd,
    100 * total_actual_usd / nullif(total_budget_usd, 0) AS utilization_pct
FROM gold_budget_vs_actuals WHERE budget_status = 'OVER BUDGET'
GROUP BY cost_center, cost_center_name, fiscal_year
