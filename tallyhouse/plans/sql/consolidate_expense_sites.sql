WITH
-- include: plans/loaded
, used (table_name, id) AS (
    SELECT 'employee', unnest([employee_id, manager_id]) FROM employees
    UNION ALL SELECT 'employee', employee_id FROM expense_reports
    UNION ALL SELECT 'expense', expense_id FROM expenses
    UNION ALL SELECT 'expense', expense_id FROM expense_exceptions
    UNION ALL SELECT 'expense', expense_id FROM expense_reports
    UNION ALL SELECT 'report', report_id FROM expense_reports
), added AS (
    SELECT loaded.*,
           coalesce(highest, 0) + row_number() OVER (PARTITION BY table_name ORDER BY line_id)
               AS new_id
    FROM loaded
    LEFT JOIN (SELECT table_name, max(id) AS highest FROM used GROUP BY ALL) USING (table_name)
    WHERE table_name IN ('employee', 'expense', 'exception', 'report')
)
SELECT a.line_id, a.table_name, employee.new_id AS employee_id, manager.new_id AS manager_id,
       expense.new_id AS expense_id, if(a.table_name = 'report', a.new_id, NULL) AS report_id
FROM added a
LEFT JOIN added employee ON employee.id = 'employee' || a.v['employee_id']
LEFT JOIN added manager ON manager.id = 'employee' || a.v['manager_id']
LEFT JOIN added expense ON expense.id = 'expense' || a.v['expense_id']
