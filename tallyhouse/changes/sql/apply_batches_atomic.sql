WITH
-- include: changes/records
, discarded AS (
    SELECT batch_id FROM records
    WHERE faulty_columns != []
       OR expense_id IS NOT NULL AND expense_id NOT IN (SELECT expense_id FROM expenses)
), applied AS (
    SELECT * REPLACE (coalesce(
        expense_id,
        (SELECT coalesce(max(expense_id), 0) FROM expenses)
            + row_number() OVER (PARTITION BY expense_id ORDER BY sent_at, feed_id)
    ) AS expense_id)
    FROM valid_records ANTI JOIN discarded USING (batch_id)
)
SELECT * EXCLUDE (feed_id, batch_id, sent_at)
FROM (FROM expenses UNION ALL BY NAME FROM applied)
QUALIFY row_number() OVER (PARTITION BY expense_id ORDER BY sent_at DESC NULLS LAST, feed_id DESC) = 1
