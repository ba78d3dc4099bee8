WITH allowed AS (
    SELECT cost_center AS center, fiscal_year AS budget_year, exact_sum(budget_amount_usd) AS year_budget_usd
    FROM silver_budget GROUP BY ALL
)
SELECT company_code, fiscal_year, document_number, line_item, cost_center, posting_date,
    (sum(exact(coalesce(signed_amount_usd, 0))) OVER so_far)::DOUBLE AS ytd_actual_usd, year_budget_usd,
    ytd_actual_usd > year_budget_usd AS is_over_budget
FROM silver_journal_entries LEFT JOIN allowed ON center = cost_center AND budget_year = year(posting_date)
WHERE cost_center <> '' AND posting_date IS NOT NULL
WINDOW so_far AS (PARTITION BY cost_center, year(posting_date)
    ORDER BY posting_date, company_code NULLS FIRST, fiscal_year NULLS FIRST, document_number, line_item)
