WITH
-- include: changes/records
SELECT * EXCLUDE (batch_id, sent_at, expense_id) FROM records
