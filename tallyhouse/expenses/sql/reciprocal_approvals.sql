WITH unique_names AS (
    SELECT employee_id AS approver_id, lower(rtrim(first_name || ' ' || last_name, ' ')) AS name
    FROM employees
    QUALIFY count(*) OVER (PARTITION BY name) = 1
), favours AS (
    SELECT employee_id, approver_id, count(*) AS reports, sum(employee_amount_reimbursement) AS amount
    FROM expense_reports JOIN unique_names ON name = lower(rtrim(approve_by, ' '))
    GROUP BY ALL
)
SELECT a.employee_id AS first_employee_id, b.employee_id AS second_employee_id,
       a.reports AS first_reports, a.amount AS first_amount,
       b.reports AS second_reports, b.amount AS second_amount
FROM favours a JOIN favours b ON a.approver_id = b.employee_id AND b.approver_id = a.employee_id
WHERE a.employee_id < b.employee_id
