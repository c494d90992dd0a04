WITH
-- include: expenses/priced
SELECT ['both', 'cost_center', 'category', 'total'][grouping(cost_center, category) + 1] AS level,
       cost_center, category, count(*) AS reports, sum(amount_usd) AS claimed_usd,
       sum(employee_amount_reimbursement) AS reimbursed
FROM expense_reports JOIN priced USING (expense_id) JOIN employees USING (employee_id)
WHERE approve_by IS NOT NULL
GROUP BY CUBE (cost_center, category)
HAVING count(*) > 0
