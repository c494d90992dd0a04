WITH
-- include: plans/stored_expenses
, outcomes (table_name, reason) AS (
    SELECT 'employee', reason FROM judged_employee
    UNION ALL SELECT 'expense', reason FROM judged_expense
    UNION ALL SELECT 'exception', reason FROM judged_exception
    UNION ALL SELECT 'report', reason FROM judged_report
)
SELECT table_name, coalesce(reason, 'stored') AS outcome, count(*) AS row_count
FROM outcomes
GROUP BY ALL
