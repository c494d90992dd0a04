SELECT employee_id, report_purpose, employee_amount_reimbursement AS reimbursement
FROM expense_reports JOIN employees USING (employee_id)
WHERE employee_id = 7 AND creation_date BETWEEN TIMESTAMP '2023-04-01' AND TIMESTAMP '2024-09-30'
