priced AS (
    SELECT *,
           lower(rtrim(expense_category, ' ')) AS category,
           lower(rtrim(expense_currency, ' ')) AS currency,
           (expense_amount * CASE currency WHEN 'eur' THEN 1.16 WHEN 'inr' THEN 0.06 ELSE 1.00 END)
               ::DECIMAL(24, 4) AS amount_usd
    FROM expenses
)
