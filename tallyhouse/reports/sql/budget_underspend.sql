SELECT cost_center, fiscal_year, max(name) AS cost_center_name, exact_sum(allowed) AS total_budget_usd,
    exact_sum(spent) AS total_actual_usd, exact_sum(spent - allowed) AS total_variance_usd,
    100 * total_actual_usd / total_budget_usd AS utilization_pct,
    exact_sum(allowed - greatest(spent, 0)) AS movable_usd
FROM budget_cells WHERE allowed > 0 AND 5 * spent < 4 * allowed
GROUP BY cost_center, fiscal_year
