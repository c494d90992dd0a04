SELECT min(rtrim(expense_category, ' ')) AS expense_type, count(*) AS total
FROM expenses
GROUP BY lower(rtrim(expense_category, ' '))
HAVING total >= 2
