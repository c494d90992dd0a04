SELECT report_id, employee_id, creation_date, employee_amount_reimbursement AS reimbursement
FROM expense_reports
WHERE creation_date BETWEEN TIMESTAMP '2023-04-01' AND TIMESTAMP '2024-09-30'
