WITH
-- include: changes/records
, versions AS (
    SELECT expense_id, sent_at, feed_id,
           [is_deleted_flag::VARCHAR, expense_category, attendees_count::VARCHAR,
            expense_amount::VARCHAR, expense_currency, receipt_attach::VARCHAR,
            transaction_date::VARCHAR] AS new_values,
           (expense_amount * CASE lower(rtrim(expense_currency, ' '))
               WHEN 'eur' THEN 1.16 WHEN 'inr' THEN 0.06 ELSE 1.00 END)::DECIMAL(24, 4) AS new_usd
    FROM (FROM expenses UNION ALL BY NAME FROM valid_records WHERE expense_id IS NOT NULL)
), steps AS (
    SELECT *, lag(new_values) OVER history AS old_values, lag(new_usd) OVER history AS old_usd
    FROM versions
    WINDOW history AS (PARTITION BY expense_id ORDER BY sent_at NULLS FIRST, feed_id)
)
SELECT feed_id, expense_id, sent_at, if(old_values IS NULL, 'insert', 'update') AS kind,
       list_filter(
           ['is_deleted_flag', 'expense_category', 'attendees_count', 'expense_amount',
            'expense_currency', 'receipt_attach', 'transaction_date'],
           lambda name, i: old_values IS NULL OR old_values[i] IS DISTINCT FROM new_values[i]
       ) AS changed_columns,
       old_usd, new_usd,
       EXISTS (
           FROM expense_reports AS r WHERE r.expense_id = steps.expense_id AND paid_date <= sent_at
       ) AS already_paid
FROM steps
WHERE feed_id IS NOT NULL AND old_values IS DISTINCT FROM new_values
