SELECT employee_id, sum(employee_amount_reimbursement) AS reimbursed
FROM expense_reports
GROUP BY employee_id
