WITH
-- include: expenses/priced
SELECT date_trunc('month', transaction_date)::DATE AS month, currency, count(*) AS expenses,
       sum(expense_amount) AS amount, sum(amount_usd) AS amount_usd,
       currency IN ('usd', 'eur', 'inr') AS has_rate
FROM priced
GROUP BY month, currency
