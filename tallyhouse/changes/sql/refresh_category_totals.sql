WITH
-- include: changes/corrected
SELECT lower(rtrim(expense_category, ' ')) AS category,
       lower(rtrim(expense_currency, ' ')) AS currency,
       count(*) AS expenses, sum(expense_amount) AS amount
FROM corrected
GROUP BY ALL
