WITH
-- include: changes/permitted_updates
, states AS (
    SELECT employee_id, cost_center, NULL::TIMESTAMP AS valid_from FROM employees
    UNION ALL
    SELECT employee_id, cost_center, issued_at
    FROM permitted_updates SEMI JOIN employees USING (employee_id)
    WHERE list_contains(assigned_columns, 'cost_center')
    QUALIFY change_id = max(change_id) OVER (PARTITION BY employee_id, issued_at)
), starts AS (
    SELECT * FROM states
    QUALIFY cost_center IS DISTINCT FROM
        lag(cost_center) OVER (PARTITION BY employee_id ORDER BY valid_from NULLS FIRST)
)
SELECT employee_id, row_number() OVER in_time AS version, cost_center, valid_from,
       lead(valid_from) OVER in_time AS valid_to
FROM starts
WINDOW in_time AS (PARTITION BY employee_id ORDER BY valid_from NULLS FIRST)
