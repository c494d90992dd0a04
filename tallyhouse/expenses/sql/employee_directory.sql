SELECT employee_id, first_name || ' ' || last_name AS employee, email_address FROM employees
