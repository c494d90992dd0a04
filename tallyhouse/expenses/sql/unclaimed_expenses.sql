WITH
-- include: expenses/priced
SELECT expense_id, expense_category, transaction_date, amount_usd
FROM priced ANTI JOIN expense_reports USING (expense_id)
WHERE is_deleted_flag IS NOT TRUE
