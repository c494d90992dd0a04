SELECT 'employees' AS table_name, 'negative_budget' AS sign,
       EXISTS (FROM employees WHERE employee_given_budget < 0) AS is_present
UNION ALL
SELECT 'employees', 'own_manager', EXISTS (FROM employees WHERE manager_id = employee_id)
UNION ALL
SELECT 'expenses', 'negative_attendees', EXISTS (FROM expenses WHERE attendees_count < 0)
UNION ALL
SELECT 'expense_reports', 'paid_to_nobody',
       EXISTS (FROM expense_reports WHERE paid_date IS NOT NULL AND employee_id IS NULL)
