SELECT statement_id, count(DISTINCT e.employee_id) AS matched,
       count(DISTINCT r.employee_id) AS referenced,
       CASE WHEN referenced > 0 THEN 'refused_reference' WHEN matched > 0 THEN 'refused_guard'
            ELSE 'no_match' END AS outcome
FROM employee_changes c
LEFT JOIN employees e ON e.employee_id = c.employee_id
LEFT JOIN expense_reports r ON r.employee_id = e.employee_id
WHERE change_kind = 'delete'
GROUP BY statement_id
