WITH referring (expense_id, referrer) AS (
    SELECT expense_id, 'exception.expense_id' FROM expense_exceptions
    UNION ALL SELECT expense_id, 'report.expense_id' FROM expense_reports
)
SELECT expense_id AS row_id, referrer, count(*) AS referring_rows
FROM referring JOIN expenses USING (expense_id)
WHERE is_deleted_flag
GROUP BY ALL
