SELECT min(rtrim(expense_category, ' ')) AS category,
       CASE WHEN length(category) <= 20 THEN rpad(category, 20, ' ') END AS expense_type,
       try_cast(count(*) AS SMALLINT) AS total,
       expense_type IS NOT NULL AND total IS NOT NULL AS fits
FROM expenses
GROUP BY lower(rtrim(expense_category, ' '))
HAVING count(*) >= 2
