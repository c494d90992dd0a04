WITH
-- include: expenses/priced
, linked AS (
    SELECT lower(rtrim(exception_code, ' ')) AS code, lower(rtrim(severity_level, ' ')) AS severity,
           p.expense_id, amount_usd,
           row_number() OVER (PARTITION BY code, severity, p.expense_id) = 1 AS is_first
    FROM expense_exceptions x LEFT JOIN priced p ON p.expense_id = x.expense_id
)
SELECT code, severity, count(*) AS exceptions, count(*) - count(expense_id) AS unlinked,
       count(DISTINCT expense_id) AS expenses,
       coalesce(sum(amount_usd) FILTER (is_first), 0) AS amount_usd
FROM linked
GROUP BY ALL
