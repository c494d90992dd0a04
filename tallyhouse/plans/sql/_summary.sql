-- include: plans/verdicts
, summary AS (
    SELECT model_name, table_name, count(line_id) FILTER (reason IS NULL) AS loaded,
           count(*) FILTER (reason IN ('malformed', 'missing', 'bad_literal')) AS bad_value,
           count(*) FILTER (reason = 'orphan') AS orphan,
           count(*) FILTER (reason LIKE 'duplicate%') AS duplicate,
           sum(coalesce(
               value_of['employee_given_budget'],
               value_of['expense_amount'],
               value_of['employee_amount_reimbursement']
           )::DECIMAL(20, 2)) FILTER (reason IS NULL) AS amount_total
    FROM declarations LEFT JOIN verdicts USING (model_name, table_name)
    GROUP BY ALL
)
