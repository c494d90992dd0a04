WITH RECURSIVE
-- include: expenses/managers
, named AS (
    SELECT m.employee_id, above, steps, lower(rtrim(first_name || ' ' || last_name, ' ')) AS name
    FROM managers m JOIN employees e ON e.employee_id = m.above
)
SELECT report_id,
       CASE WHEN max(steps) > 0 THEN 'in_chain' WHEN max(steps) = 0 THEN 'self'
            ELSE 'outside' END AS verdict,
       arg_min(above, steps) FILTER (steps > 0) AS approver_id,
       min(steps) FILTER (steps > 0) AS levels_up
FROM expense_reports r
JOIN employees USING (employee_id)
LEFT JOIN named n ON n.employee_id = r.employee_id AND name = lower(rtrim(approve_by, ' '))
WHERE approve_by IS NOT NULL
GROUP BY report_id
