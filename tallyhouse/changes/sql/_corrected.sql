-- include: changes/records
, corrected AS (
    SELECT * EXCLUDE (batch_id)
    FROM (FROM expenses UNION ALL BY NAME FROM valid_records WHERE expense_id IS NOT NULL)
    QUALIFY row_number() OVER (
        PARTITION BY expense_id ORDER BY sent_at DESC NULLS LAST, feed_id DESC
    ) = 1
)
