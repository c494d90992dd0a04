WITH
-- include: plans/stored_expenses
,
-- include: changes/updated_employees
,
-- include: changes/corrected
, due AS (
    SELECT * FROM judged_report
    WHERE reason IS NULL AND paid_date IS NULL AND employee_amount_reimbursement IS NOT NULL
      AND approve_date <= TIMESTAMP '2025-04-01'
    QUALIFY sum(employee_amount_reimbursement) OVER (PARTITION BY employee_id) > 0
)
SELECT cost_center, count(DISTINCT employee_id) AS payees, count(*) AS reports,
       sum(employee_amount_reimbursement) AS paid,
       coalesce(sum(expense_amount * CASE lower(rtrim(expense_currency, ' '))
           WHEN 'eur' THEN 1.16 WHEN 'inr' THEN 0.06 ELSE 1.00 END), 0) AS claimed_usd
FROM due JOIN updated_employees USING (employee_id) LEFT JOIN corrected USING (expense_id)
GROUP BY cost_center
