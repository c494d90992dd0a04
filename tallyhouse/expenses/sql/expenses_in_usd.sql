WITH
-- include: expenses/priced
SELECT expense_category, expense_id, expense_currency, amount_usd AS expense_amount FROM priced
