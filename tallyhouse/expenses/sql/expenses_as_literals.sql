SELECT * REPLACE (
    is_deleted_flag::INTEGER::VARCHAR AS is_deleted_flag,
    attendees_count::VARCHAR AS attendees_count,
    expense_amount::VARCHAR AS expense_amount,
    receipt_attach::INTEGER::VARCHAR AS receipt_attach,
    strftime(transaction_date, '%Y-%m-%d %H:%M:%S') AS transaction_date
), microsecond(transaction_date) % 1000000 = 0 AS exact
FROM expenses
