WITH
-- include: plans/loaded
, reports AS (
    SELECT row_number() OVER (ORDER BY line_id) AS report_id, v
    FROM loaded WHERE table_name = 'report'
), problems AS (
    SELECT 'expense' || v['expense_id'] AS id, count(*) AS exceptions
    FROM loaded
    WHERE table_name = 'exception' AND lower(rtrim(v['severity_level'], ' ')) != 'high'
    GROUP BY ALL
)
SELECT report_id,
       if(lower(rtrim(x.v['expense_category'], ' ')) IN ('taxi', 'rail', 'airfare'),
          'Travel', x.v['expense_category']) AS expense_category,
       x.v['expense_currency'] AS expense_currency,
       coalesce(exceptions, 0) AS exceptions,
       (lower(rtrim(r.v['approve_by'], ' '))
           = lower(rtrim(m.v['first_name'] || ' ' || m.v['last_name'], ' '))) IS TRUE AS by_manager
FROM reports AS r
JOIN loaded AS x ON x.id = 'expense' || r.v['expense_id']
LEFT JOIN problems ON problems.id = x.id
LEFT JOIN loaded AS e ON e.id = 'employee' || r.v['employee_id']
LEFT JOIN loaded AS m ON m.id = 'employee' || e.v['manager_id']
WHERE lower(rtrim(x.v['expense_currency'], ' ')) != 'usd'
