-- Each typed expense row with the first rule that it breaks, or with null if it is stored.
judged_employee AS (
    SELECT *, CASE WHEN length(rtrim(first_name, ' ')) > 50 THEN 'first_name_width_50'
                   WHEN length(rtrim(last_name, ' ')) > 50 THEN 'last_name_width_50'
                   WHEN length(rtrim(email_address, ' ')) > 30 THEN 'email_address_width_30'
              END AS reason
    FROM main.employees
), judged_expense AS (
    SELECT *, CASE WHEN length(rtrim(expense_category, ' ')) > 20 THEN 'expense_category_width_20'
                   WHEN length(rtrim(expense_currency, ' ')) > 10 THEN 'expense_currency_width_10'
              END AS reason
    FROM main.expenses
), employees AS (
    SELECT * EXCLUDE (reason) FROM judged_employee WHERE reason IS NULL
), expenses AS (
    SELECT * EXCLUDE (reason) FROM judged_expense WHERE reason IS NULL
), judged_exception AS (
    SELECT *, CASE WHEN length(rtrim(exception_code, ' ')) > 50 THEN 'exception_code_width_50'
                   WHEN length(rtrim(exception_message, ' ')) > 100
                       THEN 'exception_message_width_100'
                   WHEN length(rtrim(severity_level, ' ')) > 20 THEN 'severity_level_width_20'
                   WHEN expense_id IS NOT NULL
                       AND expense_id NOT IN (SELECT expense_id FROM expenses)
                       THEN 'expense_id_exists'
              END AS reason
    FROM expense_exceptions
), judged_report AS (
    SELECT *, CASE WHEN length(rtrim(report_name, ' ')) > 60 THEN 'report_name_width_60'
                   WHEN length(rtrim(report_purpose, ' ')) > 60 THEN 'report_purpose_width_60'
                   WHEN length(rtrim(approve_by, ' ')) > 50 THEN 'approve_by_width_50'
                   WHEN employee_id IS NOT NULL
                       AND employee_id NOT IN (SELECT employee_id FROM employees)
                       THEN 'employee_id_exists'
                   WHEN expense_id IS NOT NULL
                       AND expense_id NOT IN (SELECT expense_id FROM expenses)
                       THEN 'expense_id_exists'
              END AS reason
    FROM expense_reports
)
