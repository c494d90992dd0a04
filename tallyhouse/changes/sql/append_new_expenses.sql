WITH
-- include: changes/records
SELECT (SELECT coalesce(max(expense_id), 0) FROM expenses)
           + row_number() OVER (ORDER BY sent_at, feed_id) AS expense_id,
       * EXCLUDE (batch_id, sent_at, expense_id)
FROM valid_records v
WHERE v.expense_id IS NULL
