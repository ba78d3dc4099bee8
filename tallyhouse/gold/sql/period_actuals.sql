WITH netted AS (
    SELECT cost_center, gl_account, fiscal_year, fiscal_period, company_code, transaction_currency AS currency,
        round(sum(exact(signed_amount_transaction)), 2)::DOUBLE AS actual_amount_local,
        count(DISTINCT document_number) AS posting_count, count(DISTINCT nullif(vendor_id, '')) AS distinct_vendors
    FROM silver_journal_entries
    WHERE cost_center <> '' AND gl_account IS NOT NULL AND regexp_full_match(fiscal_year, '\d{4}')
        AND fiscal_period BETWEEN 1 AND 12
    GROUP BY ALL
)
SELECT cost_center, gl_account, try_cast(fiscal_year AS INTEGER) AS fiscal_year, fiscal_period AS fiscal_month,
    company_code, currency, actual_amount_local,
    to_cents(actual_amount_local / usd_rate(upper(currency))) AS actual_amount_usd, posting_count, distinct_vendors
FROM netted
