-- include: changes/permitted_updates
, versions AS (
    SELECT *, assigned_columns IS NULL AS is_stored
    FROM (FROM employees UNION ALL BY NAME FROM permitted_updates)
), updated_employees AS (
    SELECT employee_id,
           last(first_name ORDER BY NOT is_stored, issued_at, change_id)
               FILTER (is_stored OR list_contains(assigned_columns, 'first_name')) AS first_name,
           last(last_name ORDER BY NOT is_stored, issued_at, change_id)
               FILTER (is_stored OR list_contains(assigned_columns, 'last_name')) AS last_name,
           last(email_address ORDER BY NOT is_stored, issued_at, change_id)
               FILTER (is_stored OR list_contains(assigned_columns, 'email_address')) AS email_address,
           last(is_active_flag ORDER BY NOT is_stored, issued_at, change_id)
               FILTER (is_stored OR list_contains(assigned_columns, 'is_active_flag')) AS is_active_flag,
           last(cost_center ORDER BY NOT is_stored, issued_at, change_id)
               FILTER (is_stored OR list_contains(assigned_columns, 'cost_center')) AS cost_center,
           max(employee_given_budget) FILTER (is_stored) AS employee_given_budget,
           last(manager_id ORDER BY NOT is_stored, issued_at, change_id)
               FILTER (is_stored OR list_contains(assigned_columns, 'manager_id')) AS manager_id,
           count(change_id) AS updates
    FROM versions
    GROUP BY employee_id
    HAVING bool_or(is_stored)
)
