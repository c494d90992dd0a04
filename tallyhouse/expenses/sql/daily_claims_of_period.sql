SELECT creation_date::DATE AS day, count(*) AS reports,
       sum(employee_amount_reimbursement) AS claimed
FROM expense_reports
WHERE creation_date BETWEEN TIMESTAMP '2023-04-01' AND TIMESTAMP '2024-09-30'
GROUP BY ALL
