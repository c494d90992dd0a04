WITH lives AS (
    SELECT cost_center, creation_date::DATE AS opens,
           if(approve_date < creation_date, creation_date, approve_date)::DATE AS closes
    FROM expense_reports JOIN employees USING (employee_id)
), days AS (
    SELECT unnest(generate_series(DATE '2023-01-01', DATE '2024-12-31', INTERVAL 1 DAY))::DATE AS day
)
SELECT cost_center, day,
       count(*) FILTER (opens = day) AS opened,
       count(*) FILTER (closes = day) AS closed,
       count(*) FILTER (opens <= day AND (closes IS NULL OR closes > day)) AS backlog
FROM lives, days
GROUP BY ALL
