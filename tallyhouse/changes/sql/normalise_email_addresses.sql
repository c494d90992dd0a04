SELECT * REPLACE (
    if(is_active_flag, lower(rtrim(email_address, ' ')), email_address) AS email_address
)
FROM employees
