SELECT cost_center, sum(employee_amount_reimbursement) AS spent
FROM expense_reports JOIN employees USING (employee_id)
WHERE approve_by IS NOT NULL
  AND creation_date BETWEEN TIMESTAMP '2023-04-01' AND TIMESTAMP '2024-09-30'
GROUP BY cost_center
