SELECT cost_center, posting_month_date AS posting_month, upper(transaction_currency) AS currency,
    count(*) AS line_count, coalesce(exact_sum(signed_amount_transaction), 0) AS actual_amount
FROM silver_journal_entries WHERE cost_center <> '' AND posting_date IS NOT NULL GROUP BY ALL
