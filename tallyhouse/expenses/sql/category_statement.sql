WITH
-- include: expenses/priced
SELECT expense_id, transaction_date, expense_category, expense_currency, expense_amount, amount_usd
FROM priced
WHERE lower(rtrim(expense_category, ' ')) = 'taxi'
  AND transaction_date BETWEEN TIMESTAMP '2023-04-01' AND TIMESTAMP '2024-09-30'
