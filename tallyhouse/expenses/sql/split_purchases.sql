WITH
-- include: expenses/priced
, claimants AS (
    SELECT expense_id, first(employee_id ORDER BY report_id) AS employee_id
    FROM expense_reports
    WHERE employee_id IS NOT NULL
    GROUP BY expense_id
)
SELECT employee_id, transaction_date::DATE AS day, category, count(*) AS expenses,
       sum(p.amount_usd) AS amount_usd, min(expense_id) AS first_expense_id
FROM priced p JOIN claimants USING (expense_id)
WHERE is_deleted_flag IS NOT TRUE AND p.amount_usd > 0 AND p.amount_usd <= 500
GROUP BY ALL
HAVING sum(p.amount_usd) > 500
