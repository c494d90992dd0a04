feed_texts AS (
    SELECT feed_id, batch_id, sent_at, expense_id, unnest(range(7)) AS place,
           unnest(['is_deleted_flag', 'expense_category', 'attendees_count', 'expense_amount',
                   'expense_currency', 'receipt_attach', 'transaction_date']) AS column_name,
           unnest([is_deleted_flag, expense_category, attendees_count, expense_amount,
                   expense_currency, receipt_attach, transaction_date]) AS text,
           unnest(['bit', 'text', 'int', 'money', 'text', 'bit', 'datetime']) AS kind,
           unnest([NULL, 20, NULL, NULL, 10, NULL, NULL]) AS width
    FROM (SELECT DISTINCT * FROM expense_feed)
), feed_cells AS (
    SELECT *,
    -- include: functions/canonical_value
    AS value
    FROM feed_texts
), records AS (
    SELECT feed_id, batch_id, sent_at, expense_id,
           (max(value) FILTER (place = 0))::BOOLEAN AS is_deleted_flag,
           max(value) FILTER (place = 1) AS expense_category,
           (max(value) FILTER (place = 2))::INTEGER AS attendees_count,
           (max(value) FILTER (place = 3))::DECIMAL(20, 2) AS expense_amount,
           max(value) FILTER (place = 4) AS expense_currency,
           (max(value) FILTER (place = 5))::BOOLEAN AS receipt_attach,
           (max(value) FILTER (place = 6))::TIMESTAMP AS transaction_date,
           coalesce(list(column_name ORDER BY place)
                    FILTER (value IS NULL AND (text IS NOT NULL OR place > 0)), []) AS faulty_columns
    FROM feed_cells
    GROUP BY ALL
), valid_records AS (
    SELECT * EXCLUDE (faulty_columns) FROM records WHERE faulty_columns = []
)
