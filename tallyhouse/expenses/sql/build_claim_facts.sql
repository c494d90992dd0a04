WITH
-- include: expenses/priced
, recorded AS (
    SELECT expense_id, count(*) AS exceptions,
           list_sort(list(DISTINCT lower(rtrim(exception_code, ' ')))) AS codes
    FROM expense_exceptions
    GROUP BY expense_id
)
SELECT report_id, date_trunc('month', creation_date)::DATE AS month,
       first_name || ' ' || last_name AS employee, cost_center, expense_category, amount_usd,
       employee_amount_reimbursement AS reimbursement,
       CASE WHEN paid_date IS NOT NULL THEN 'paid' WHEN approve_date IS NOT NULL THEN 'approved'
            ELSE 'open' END AS state,
       coalesce(exceptions, 0) AS exceptions, coalesce(codes, []) AS exception_codes
FROM expense_reports
LEFT JOIN employees USING (employee_id)
LEFT JOIN priced USING (expense_id)
LEFT JOIN recorded USING (expense_id)
