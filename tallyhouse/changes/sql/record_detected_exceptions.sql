WITH
-- include: expenses/policy_breaches
SELECT DISTINCT rule AS exception_code, 'Found by the policy check' AS exception_message,
       'unrated' AS severity_level, expense_id
FROM breaches
WHERE NOT on_record
