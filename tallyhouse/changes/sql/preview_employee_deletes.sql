SELECT DISTINCT statement_id, e.*
FROM employee_changes c JOIN employees e ON e.employee_id = c.employee_id
WHERE change_kind = 'delete'
