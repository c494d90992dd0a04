SELECT report_id, creation_date, expense_id, employee_amount_reimbursement AS reimbursement,
       CASE WHEN paid_date IS NOT NULL THEN 'paid' WHEN approve_date IS NOT NULL THEN 'approved'
            ELSE 'open' END AS state
FROM expense_reports
WHERE employee_id = 7 AND creation_date BETWEEN TIMESTAMP '2023-04-01' AND TIMESTAMP '2024-09-30'
