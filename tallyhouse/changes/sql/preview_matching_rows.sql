SELECT * FROM expenses WHERE lower(rtrim(expense_currency, ' ')) = 'eur'
