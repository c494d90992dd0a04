WITH
-- include: expenses/priced
, pending AS (
    SELECT cost_center, amount_usd, creation_date, DATE '2024-12-01' - creation_date::DATE AS age
    FROM expense_reports JOIN priced USING (expense_id) JOIN employees USING (employee_id)
    WHERE creation_date < TIMESTAMP '2024-12-01'
      AND (approve_date < TIMESTAMP '2024-12-01') IS NOT TRUE
)
SELECT cost_center,
       CASE WHEN age > 90 THEN '91+' WHEN age > 30 THEN '31-90' WHEN age > 7 THEN '8-30'
            ELSE '1-7' END AS age_band,
       count(*) AS reports, sum(amount_usd) AS amount_usd, min(creation_date) AS oldest_created
FROM pending
GROUP BY ALL
