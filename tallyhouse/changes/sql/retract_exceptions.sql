SELECT * FROM expense_exceptions
WHERE expense_id IN (SELECT expense_id FROM expenses WHERE is_deleted_flag)
