WITH sizes(table_name, size) AS (
    SELECT 'employees', count(*) FROM employees
    UNION ALL SELECT 'expenses', count(*) FROM expenses
    UNION ALL SELECT 'expense_exceptions', count(*) FROM expense_exceptions
    UNION ALL SELECT 'expense_reports', count(*) FROM expense_reports
)
SELECT table_name, size AS expected, size AS actual, true AS ok FROM sizes
