WITH texts AS (
    SELECT employee_id, employee_id::VARCHAR AS code, first_name || ' ' || last_name AS name,
           cost_center::VARCHAR AS center
    FROM employees
)
SELECT employee_id,
       if(length(code) <= 5, rpad(code, 5, ' '), NULL) AS employee_code,
       if(length(rtrim(name, ' ')) <= 25, rpad(name, 25, ' '), NULL) AS employee,
       if(length(center) <= 6, rpad(center, 6, ' '), NULL) AS cost_center,
       employee_code || employee || cost_center IS NOT NULL AS fits
FROM texts
