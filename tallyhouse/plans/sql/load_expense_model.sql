WITH
-- include: plans/summary
SELECT table_name, 0::BIGINT AS rows_before, loaded, bad_value, orphan, duplicate, amount_total
FROM summary
WHERE model_name = 'expense'
