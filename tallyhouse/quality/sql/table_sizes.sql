SELECT 'employees' AS table_name, count(*) AS row_count FROM employees
UNION ALL SELECT 'expenses', count(*) FROM expenses
UNION ALL SELECT 'expense_exceptions', count(*) FROM expense_exceptions
UNION ALL SELECT 'expense_reports', count(*) FROM expense_reports
UNION ALL SELECT 'employee_changes', count(*) FROM employee_changes
UNION ALL SELECT 'expense_feed', count(*) FROM expense_feed
UNION ALL SELECT 'camp_users', count(*) FROM camp_users
UNION ALL SELECT 'camp_schedule', count(*) FROM camp_schedule
UNION ALL SELECT 'student_schedule', count(*) FROM student_schedule
UNION ALL SELECT 'student_payments', count(*) FROM student_payments
UNION ALL SELECT 'student_consents', count(*) FROM student_consents
UNION ALL SELECT 'load_rows', count(*) FROM load_rows
