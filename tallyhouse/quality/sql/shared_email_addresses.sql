SELECT employee_id, min(rtrim(email_address, ' ')) OVER sharing AS address,
       count(*) OVER sharing AS holders, min(employee_id) OVER sharing AS first_employee_id
FROM employees
WINDOW sharing AS (PARTITION BY lower(rtrim(email_address, ' ')))
QUALIFY holders > 1
