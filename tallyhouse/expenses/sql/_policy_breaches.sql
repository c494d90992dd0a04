-- include: expenses/priced
, tested AS (
    SELECT report_id, expense_id, unnest([
        if(is_receipt_required AND NOT receipt_attach, 'missing_receipt', NULL),
        if(amount_usd > employee_given_budget, 'over_budget', NULL),
        if(currency NOT IN ('usd', 'eur', 'inr'), 'unsupported_currency', NULL),
        if(transaction_date + INTERVAL 365 DAY < creation_date, 'stale_transaction', NULL)
    ]) AS rule
    FROM expense_reports JOIN priced USING (expense_id) LEFT JOIN employees USING (employee_id)
), breaches AS (
    SELECT report_id, rule, expense_id,
           EXISTS (FROM expense_exceptions x WHERE x.expense_id = tested.expense_id) AS on_record
    FROM tested
    WHERE rule IS NOT NULL
)
