SELECT count(*) AS total_line_items, count(DISTINCT document_number) AS distinct_documents,
    count(DISTINCT nullif(company_code, '')) AS company_codes,
    count(DISTINCT nullif(cost_center, '')) AS cost_centers,
    count(DISTINCT nullif(gl_account, '')) AS gl_accounts,
    count(DISTINCT nullif(fiscal_year, '')) AS fiscal_years,
    min(posting_date) AS earliest_posting, max(posting_date) AS latest_posting,
    coalesce(exact_sum(if(debit_credit = 'S', amount_usd, 0)), 0) AS total_debits_usd,
    coalesce(exact_sum(if(debit_credit = 'H', amount_usd, 0)), 0) AS total_credits_usd
FROM silver_journal_entries
