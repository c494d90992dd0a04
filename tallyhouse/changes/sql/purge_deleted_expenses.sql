WITH counted AS (
    SELECT expense_id,
           (SELECT count(*) FROM expense_reports r WHERE r.expense_id = e.expense_id) AS reports,
           (SELECT count(*) FROM expense_exceptions x WHERE x.expense_id = e.expense_id) AS exceptions
    FROM expenses e
    WHERE is_deleted_flag
)
SELECT *, if(reports = 0 AND exceptions = 0, 'purged', 'blocked') AS outcome FROM counted
