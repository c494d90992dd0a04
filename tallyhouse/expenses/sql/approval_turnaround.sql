WITH stages AS (
    SELECT employee_id, 'approval' AS stage, creation_date AS began, approve_date AS ended
    FROM expense_reports
    UNION ALL
    SELECT employee_id, 'payment', approve_date, paid_date FROM expense_reports
), durations AS (
    SELECT cost_center, stage, count(*) AS reports,
           list_sort(list((epoch_us(ended) - epoch_us(began)) // 1000000)) AS seconds
    FROM stages JOIN employees USING (employee_id)
    WHERE began <= ended
    GROUP BY ALL
)
SELECT cost_center, stage, reports, seconds[(reports + 1) // 2] AS median_seconds,
       seconds[(9 * reports + 9) // 10] AS p90_seconds, seconds[reports] AS max_seconds
FROM durations
