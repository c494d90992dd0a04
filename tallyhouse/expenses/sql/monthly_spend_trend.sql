WITH spend AS (
    SELECT cost_center, date_trunc('month', creation_date)::DATE AS month,
           sum(employee_amount_reimbursement) AS spent
    FROM expense_reports JOIN employees USING (employee_id)
    WHERE approve_by IS NOT NULL
    GROUP BY ALL
), months AS (
    SELECT cost_center,
           unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH))::DATE AS month
    FROM spend
    GROUP BY cost_center
), filled AS (
    SELECT cost_center, month, coalesce(spent, 0) AS spent
    FROM months LEFT JOIN spend USING (cost_center, month)
)
SELECT *,
       spent - lag(spent) OVER (PARTITION BY cost_center ORDER BY month) AS spent_change,
       sum(spent) OVER (PARTITION BY cost_center, year(month) ORDER BY month) AS year_to_date
FROM filled
