WITH approvers AS (
    SELECT lower(rtrim(approve_by, ' ')) AS approver, count(*) AS reports,
           sum(employee_amount_reimbursement) AS approved_amount
    FROM expense_reports
    WHERE approve_by IS NOT NULL
    GROUP BY ALL
)
SELECT approver, reports, approved_amount, count(e.employee_id) AS candidates,
       if(candidates = 1, min(e.employee_id), NULL) AS employee_id
FROM approvers LEFT JOIN employees e ON approver = lower(rtrim(first_name || ' ' || last_name, ' '))
GROUP BY approver, reports, approved_amount
