WITH
-- include: expenses/priced
, claimants AS (
    SELECT expense_id, first(employee_id ORDER BY report_id) AS employee_id
    FROM expense_reports
    WHERE employee_id IS NOT NULL
    GROUP BY expense_id
), neighbours AS (
    SELECT expense_id, employee_id, lag(expense_id) OVER alike AS previous_expense_id,
           epoch_us(transaction_date) - epoch_us(lag(transaction_date) OVER alike) AS gap
    FROM priced JOIN claimants USING (expense_id)
    WHERE is_deleted_flag IS NOT TRUE
    WINDOW alike AS (
        PARTITION BY employee_id, expense_amount, category, currency
        ORDER BY transaction_date, expense_id
    )
)
SELECT expense_id, employee_id, previous_expense_id, gap // 1000000 AS gap_seconds
FROM neighbours
WHERE gap <= 72 * 3600 * 1000000::BIGINT
