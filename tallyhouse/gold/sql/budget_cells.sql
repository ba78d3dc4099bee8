WITH planned AS (
    SELECT cost_center, gl_account, fiscal_year, fiscal_month, max(cost_center_name) AS name, count(*) AS lines,
        sum(exact(budget_amount_usd)) AS allowed
    FROM silver_budget GROUP BY ALL
), posted AS (
    SELECT cost_center, gl_account, fiscal_year, fiscal_month, sum(exact(actual_amount_usd)) AS total
    FROM period_actuals GROUP BY ALL
)
SELECT planned.*, coalesce(total, 0) AS spent, total IS NOT NULL AS was_posted
FROM planned LEFT JOIN posted USING (cost_center, gl_account, fiscal_year, fiscal_month)
