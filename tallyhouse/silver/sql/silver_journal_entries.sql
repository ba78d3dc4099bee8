WITH newest AS (
    SELECT DISTINCT ON (company_code, fiscal_year, accounting_document, ledger_gl_line_item) *,
        as_number(amount) AS value, as_erp_date(posting_date) AS posted
    FROM journal_entries
    WHERE accounting_document IS NOT NULL AND ledger_gl_line_item IS NOT NULL ORDER BY record_id DESC
), converted AS (
    SELECT *, to_cents(value / usd_rate(upper(transaction_currency))) AS amount_usd FROM newest
)
SELECT company_code, fiscal_year, accounting_document AS document_number, ledger_gl_line_item AS line_item,
    gl_account, cost_center, supplier_id AS vendor_id, document_type, debit_credit_code AS debit_credit,
    as_whole(fiscal_period) AS fiscal_period, posted AS posting_date,
    date_trunc('month', posted)::DATE AS posting_month_date, transaction_currency,
    value AS amount_transaction_curr, amount_usd,
    if(debit_credit = 'H', 0 - value, value) AS signed_amount_transaction,
    CASE debit_credit WHEN 'S' THEN amount_usd WHEN 'H' THEN 0 - amount_usd ELSE 0 END AS signed_amount_usd,
    as_number(quantity) AS quantity, purchase_order AS po_number, purchase_order_item AS po_item
FROM converted
