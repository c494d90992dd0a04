SELECT 'employee' AS table_name, 'primary_key' AS rule,
       count(*) > count(DISTINCT employee_id) AS is_broken
FROM employees
UNION ALL SELECT 'expense', 'primary_key', count(*) > count(DISTINCT expense_id) FROM expenses
UNION ALL SELECT 'report', 'primary_key', count(*) > count(DISTINCT report_id) FROM expense_reports
UNION ALL
SELECT 'exception', 'expense_id_exists', count(expense_id) > 0
FROM expense_exceptions ANTI JOIN expenses USING (expense_id)
UNION ALL
SELECT 'report', 'employee_id_exists', count(employee_id) > 0
FROM expense_reports ANTI JOIN employees USING (employee_id)
UNION ALL
SELECT 'report', 'expense_id_exists', count(expense_id) > 0
FROM expense_reports ANTI JOIN expenses USING (expense_id)
