SELECT report_id, employee_id, creation_date, employee_amount_reimbursement AS reimbursement,
       expense_id, first_name || ' ' || last_name AS employee, cost_center
FROM expense_reports JOIN employees USING (employee_id)
