SELECT report_id, r.expense_id, exception_count AS stated, count(x.expense_id) AS recorded
FROM expense_reports r LEFT JOIN expense_exceptions x ON x.expense_id = r.expense_id
GROUP BY ALL
HAVING stated IS NULL OR stated != recorded
