SELECT employee_id, count(*) AS reports
FROM expense_reports
WHERE employee_id IS NOT NULL
GROUP BY employee_id
HAVING reports >= 12
