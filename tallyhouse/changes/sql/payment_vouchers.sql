SELECT row_number() OVER (ORDER BY paid_date, report_id) AS voucher, paid_date, report_id,
       employee_id, employee_amount_reimbursement AS reimbursement
FROM expense_reports
WHERE paid_date IS NOT NULL
