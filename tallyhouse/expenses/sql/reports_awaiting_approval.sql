SELECT report_id, employee_id, creation_date, employee_amount_reimbursement AS reimbursement
FROM expense_reports
WHERE approve_date IS NULL
