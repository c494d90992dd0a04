WITH
-- include: expenses/priced
, quartiles AS (
    SELECT category, currency, count(*) AS n, list_sort(list(expense_amount)) AS amounts,
           amounts[(n + 3) // 4] AS q1, amounts[(3 * n + 3) // 4] AS q3
    FROM priced
    GROUP BY category, currency
)
SELECT expense_id, expense_amount, q1, q3
FROM priced JOIN quartiles USING (category, currency)
WHERE n >= 20 AND expense_amount > q3 + 3 * (q3 - q1)
