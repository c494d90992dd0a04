SELECT report_id, employee_id, creation_date, employee_amount_reimbursement AS reimbursement,
       approve_by
FROM expense_reports
WHERE approve_by IS NOT NULL
