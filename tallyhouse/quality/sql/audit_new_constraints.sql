WITH counted(table_name, rule, violations) AS (
    SELECT 'employees', 'manager_exists', count(manager_id) FROM employees
    WHERE manager_id NOT IN (SELECT employee_id FROM employees)
    UNION ALL SELECT 'employees', 'email_unique', count(*) FROM (
        FROM employees QUALIFY count(*) OVER (PARTITION BY lower(rtrim(email_address, ' '))) > 1)
    UNION ALL SELECT 'employees', 'budget_not_negative', count(*) FROM employees
    WHERE employee_given_budget < 0
    UNION ALL SELECT 'expenses', 'attendees_tinyint', count(*) FROM expenses
    WHERE attendees_count < 0 OR attendees_count > 255
    UNION ALL SELECT 'expenses', 'currency_width_10', count(*) FROM expenses
    WHERE length(rtrim(expense_currency, ' ')) > 10
    UNION ALL SELECT 'expense_reports', 'employee_required', count(*) FROM expense_reports
    WHERE employee_id IS NULL
    UNION ALL SELECT 'expense_reports', 'purpose_width_25', count(*) FROM expense_reports
    WHERE length(rtrim(report_purpose, ' ')) > 25
    UNION ALL SELECT 'expense_reports', 'expense_unique', count(*) FROM (
        FROM expense_reports QUALIFY count(*) OVER (PARTITION BY expense_id) > 1)
)
SELECT *, violations = 0 AS can_add FROM counted
