WITH
-- include: changes/permitted_updates
, charges AS (
    SELECT e.cost_center AS stored_center, employee_amount_reimbursement, coalesce((
        SELECT last(u.cost_center ORDER BY issued_at, change_id)
        FROM permitted_updates u
        WHERE u.employee_id = r.employee_id AND issued_at <= creation_date
          AND list_contains(assigned_columns, 'cost_center')
    ), e.cost_center) AS cost_center
    FROM expense_reports r JOIN employees e USING (employee_id)
    WHERE approve_by IS NOT NULL
)
SELECT cost_center, count(*) AS reports, count(*) FILTER (cost_center != stored_center) AS moved,
       sum(employee_amount_reimbursement) AS spent
FROM charges
GROUP BY cost_center
