register AS (
    SELECT transaction_date AS bought_at, expense_id, expense_category AS category,
           expense_amount AS amount, expense_currency AS currency
    FROM expenses
)
