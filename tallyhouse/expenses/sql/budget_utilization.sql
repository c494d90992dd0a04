WITH
-- include: expenses/priced
SELECT e.employee_id, employee_given_budget AS budget,
       coalesce(sum(employee_amount_reimbursement) FILTER (approve_by IS NOT NULL), 0) AS spent,
       coalesce(sum(amount_usd) FILTER (approve_by IS NULL), 0) AS open_usd,
       budget - spent AS remaining,
       CASE WHEN spent > budget THEN 'over' WHEN spent + open_usd > budget THEN 'at_risk'
            ELSE 'within' END AS status
FROM employees e
LEFT JOIN expense_reports r ON r.employee_id = e.employee_id AND year(creation_date) = 2024
LEFT JOIN priced USING (expense_id)
GROUP BY e.employee_id, employee_given_budget
