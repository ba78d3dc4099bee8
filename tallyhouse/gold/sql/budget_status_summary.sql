SELECT CASE WHEN 10 * spent > 11 * allowed THEN 'OVER BUDGET' WHEN 2 * spent > allowed THEN 'SIGNIFICANTLY UNDER'
        WHEN spent = 0 AND allowed > 0 THEN 'NO ACTUALS YET' ELSE 'ON TRACK' END AS budget_status,
    if(was_posted, 'SAP_ACDOCA', 'NO_ACTUALS') AS actual_data_source, fiscal_year,
    count(DISTINCT cost_center) AS cost_centers, sum(lines)::BIGINT AS budget_lines,
    exact_sum(allowed) AS total_budget_usd, exact_sum(spent) AS total_actual_usd,
    exact_sum(spent - allowed) AS total_variance_usd, avg(100 * spent / nullif(abs(allowed), 0)) AS avg_utilization_pct
FROM budget_cells GROUP BY ALL
