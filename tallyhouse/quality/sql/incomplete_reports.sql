SELECT report_id, 'employee_id' AS column_name FROM expense_reports WHERE employee_id IS NULL
UNION ALL
SELECT report_id, 'approve_date' FROM expense_reports WHERE approve_date IS NULL
UNION ALL
SELECT report_id, 'employee_amount_reimbursement' FROM expense_reports
WHERE employee_amount_reimbursement IS NULL
