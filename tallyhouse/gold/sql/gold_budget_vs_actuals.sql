WITH paired AS (
    SELECT record_id, posted.company_code AS actual_company_code, posted.currency AS actual_currency, cost_center,
        cost_center_name, gl_account, fiscal_year, fiscal_month, exact(budget_amount_usd) AS allowed,
        coalesce(exact(actual_amount_usd), 0) AS spent, posting_count AS postings,
        actual_amount_usd IS NOT NULL AS was_posted
    FROM silver_budget LEFT JOIN period_actuals posted USING (cost_center, gl_account, fiscal_year, fiscal_month)
)
SELECT * EXCLUDE (allowed, spent, postings, was_posted), allowed::DOUBLE AS budget_amount_usd,
    spent::DOUBLE AS actual_amount_usd, coalesce(postings, 0) AS posting_count,
    (spent - allowed)::DOUBLE AS variance_usd, 100 * (spent - allowed) / nullif(abs(allowed), 0) AS variance_pct,
    100 * spent / nullif(abs(allowed), 0) AS utilization_pct,
    CASE WHEN 10 * spent > 11 * allowed THEN 'OVER BUDGET' WHEN 2 * spent > allowed THEN 'SIGNIFICANTLY UNDER'
        WHEN spent = 0 AND allowed > 0 THEN 'NO ACTUALS YET' ELSE 'ON TRACK' END AS budget_status,
    if(was_posted, 'SAP_ACDOCA', 'NO_ACTUALS') AS actual_data_source
FROM paired
