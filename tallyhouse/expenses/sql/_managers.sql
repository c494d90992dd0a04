-- Every employee with themselves and each manager above them, until someone would be met twice.
managers AS (
    SELECT employee_id, employee_id AS above, manager_id AS next, 0 AS steps, [employee_id] AS met
    FROM employees
    UNION ALL
    SELECT m.employee_id, e.employee_id, e.manager_id, steps + 1, list_append(met, e.employee_id)
    FROM managers m JOIN employees e ON e.employee_id = m.next
    WHERE NOT list_contains(met, e.employee_id)
)
