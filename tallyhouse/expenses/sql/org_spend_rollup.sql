WITH RECURSIVE
-- include: expenses/managers
, spend AS (
    SELECT employee_id, sum(employee_amount_reimbursement) AS spent
    FROM expense_reports
    WHERE approve_by IS NOT NULL
    GROUP BY employee_id
)
SELECT above AS employee_id, count(*) AS team_size, sum(employee_given_budget) AS team_budget,
       coalesce(sum(spent), 0) AS team_spent
FROM managers JOIN employees USING (employee_id) LEFT JOIN spend USING (employee_id)
GROUP BY above
