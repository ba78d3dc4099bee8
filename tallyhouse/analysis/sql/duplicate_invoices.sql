SELECT po_number, po_item, transaction_currency, quantity, amount_transaction_curr AS amount,
    count(*) FILTER (debit_credit = 'S') AS invoice_lines, count(*) FILTER (debit_credit = 'H') AS credit_lines,
    invoice_lines - credit_lines - 1 AS surplus_lines,
    min(posting_date) FILTER (debit_credit = 'S') AS first_invoiced,
    max(posting_date) FILTER (debit_credit = 'S') AS last_invoiced,
    (sum(exact(signed_amount_usd)) - max(exact(amount_usd)))::DOUBLE AS at_risk_usd
FROM silver_journal_entries
WHERE po_number <> '' AND po_item <> '' AND amount_transaction_curr > 0
GROUP BY 1, 2, 3, 4, 5 HAVING surplus_lines > 0
