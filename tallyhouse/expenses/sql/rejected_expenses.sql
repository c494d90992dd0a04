SELECT expense_category, expense_amount, report_name, report_purpose,
       first_name || ' ' || last_name AS employee
FROM expense_reports JOIN expenses USING (expense_id) JOIN employees USING (employee_id)
WHERE approve_date IS NULL
