SELECT report_id, employee_id, creation_date, employee_amount_reimbursement AS reimbursement
FROM expense_reports
WHERE approve_date IS NOT NULL AND paid_date IS NULL OR is_receipt_required AND NOT is_receipt_attach
