-- The built-in distance counts bytes, so it only narrows the pairs; slices then count code points.
WITH names AS (
    SELECT lower(rtrim(first_name || ' ' || last_name, ' ')) AS full_name, count(*) AS employees,
           min(employee_id) AS first_employee_id
    FROM employees
    GROUP BY ALL
), unknown_names AS (
    SELECT lower(rtrim(approve_by, ' ')) AS approver FROM expense_reports WHERE approve_by IS NOT NULL
    EXCEPT
    SELECT full_name FROM names
), places AS (
    SELECT *, unnest(range(length(approver) + 1)) AS same
    FROM unknown_names, names
    WHERE abs(length(approver) - length(full_name)) <= 1 AND levenshtein(approver, full_name) <= 4
)
SELECT DISTINCT approver, full_name, employees, first_employee_id
FROM places
WHERE approver[:same] = full_name[:same]
  AND (approver[same + 2:] IN (full_name[same + 1:], full_name[same + 2:])
       OR approver[same + 1:] = full_name[same + 2:])
