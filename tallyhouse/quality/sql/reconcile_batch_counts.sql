SELECT batch_id, max(batch_rows)::BIGINT AS expected, count(*) AS delivered,
       count(DISTINCT feed_id) AS actual,
       coalesce(['short', 'ok', 'over'][sign(actual - expected) + 2], 'undeclared') AS status
FROM expense_feed
GROUP BY batch_id
