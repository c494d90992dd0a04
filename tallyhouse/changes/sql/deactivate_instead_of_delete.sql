WITH requests AS (
    SELECT employee_id, min(issued_at) AS requested_at
    FROM employee_changes
    WHERE change_kind = 'delete'
    GROUP BY employee_id
)
SELECT e.* REPLACE (e.is_active_flag AND requested_at IS NULL AS is_active_flag),
       if(e.is_active_flag, requested_at, NULL) AS deactivated_at
FROM employees e LEFT JOIN requests USING (employee_id)
