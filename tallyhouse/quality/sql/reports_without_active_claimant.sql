SELECT report_id, employee_id, creation_date, paid_date
FROM expense_reports LEFT JOIN employees USING (employee_id)
WHERE employee_id IS NOT NULL AND is_active_flag IS NOT TRUE
