SELECT e.employee_id, count(report_id) AS reports, sum(employee_amount_reimbursement) AS reimbursed
FROM employees e
LEFT JOIN expense_reports r ON r.employee_id = e.employee_id
    AND creation_date BETWEEN TIMESTAMP '2024-01-01' AND TIMESTAMP '2024-06-30'
GROUP BY e.employee_id
