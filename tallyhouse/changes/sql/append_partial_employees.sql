WITH accepted AS (
    SELECT * FROM employee_changes
    WHERE change_kind = 'insert'
    QUALIFY bool_and(coalesce(
        list_has_all(assigned_columns, ['first_name', 'last_name', 'email_address',
                                        'is_active_flag', 'cost_center', 'employee_given_budget'])
        AND length(rtrim(first_name, ' ')) <= 50 AND length(rtrim(last_name, ' ')) <= 50
        AND length(rtrim(email_address, ' ')) <= 30 AND is_active_flag IS NOT NULL
        AND cost_center IS NOT NULL AND employee_given_budget IS NOT NULL,
        false
    )) OVER (PARTITION BY statement_id)
)
SELECT (SELECT coalesce(max(employee_id), 0) FROM employees)
           + row_number() OVER (ORDER BY issued_at, change_id) AS employee_id,
       change_id, first_name, last_name, email_address, is_active_flag, cost_center,
       employee_given_budget,
       if(list_contains(assigned_columns, 'manager_id'), manager_id, NULL) AS manager_id
FROM accepted
