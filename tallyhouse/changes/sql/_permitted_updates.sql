permitted_updates AS (
    SELECT * FROM employee_changes
    WHERE change_kind = 'update'
    QUALIFY bool_or(
        list_contains(assigned_columns, 'employee_given_budget')
        OR list_contains(assigned_columns, 'first_name')
            AND coalesce(length(rtrim(first_name, ' ')) > 50, true)
        OR list_contains(assigned_columns, 'last_name')
            AND coalesce(length(rtrim(last_name, ' ')) > 50, true)
        OR list_contains(assigned_columns, 'email_address')
            AND coalesce(length(rtrim(email_address, ' ')) > 30, true)
        OR list_contains(assigned_columns, 'is_active_flag') AND is_active_flag IS NULL
        OR list_contains(assigned_columns, 'cost_center') AND cost_center IS NULL
    ) OVER (PARTITION BY statement_id) IS NOT TRUE
)
