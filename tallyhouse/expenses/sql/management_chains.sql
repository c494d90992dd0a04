WITH RECURSIVE
-- include: expenses/managers
, ends AS (
    SELECT m.employee_id, max(steps) AS steps, last(above ORDER BY steps) AS above,
           last(next ORDER BY steps) AS next,
           arg_min(above, steps) FILTER (steps > 0 AND is_active_flag) AS active_manager_id
    FROM managers m JOIN employees e ON e.employee_id = m.above
    GROUP BY m.employee_id
)
SELECT ends.employee_id,
       CASE WHEN next IS NULL THEN 'top' WHEN again.employee_id IS NULL THEN 'broken'
            WHEN next = ends.employee_id THEN 'loop' ELSE 'below_loop' END AS status,
       if(again.employee_id IS NULL, above, NULL) AS root_id,
       if(again.employee_id IS NULL, steps, NULL) AS depth,
       active_manager_id
FROM ends LEFT JOIN employees again ON again.employee_id = ends.next
