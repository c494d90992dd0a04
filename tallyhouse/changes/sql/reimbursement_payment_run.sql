SELECT employee_id, first_name || ' ' || last_name AS payee, count(*) AS reports,
       sum(employee_amount_reimbursement) AS amount, min(approve_date) AS oldest_approval
FROM expense_reports JOIN employees USING (employee_id)
WHERE approve_date <= TIMESTAMP '2025-01-06 09:00:00'
  AND paid_date IS NULL AND employee_amount_reimbursement IS NOT NULL
GROUP BY ALL
HAVING amount > 0
