WITH
-- include: expenses/priced
SELECT expense_id, count(*) AS reports, count(DISTINCT employee_id) AS claimants,
       first(report_id ORDER BY creation_date, report_id) AS first_report_id,
       coalesce(sum(employee_amount_reimbursement) FILTER (paid_date IS NOT NULL), 0) AS paid,
       if(paid > 0 AND paid > amount_usd, paid - amount_usd, 0)::DECIMAL(38, 4) AS overpaid
FROM expense_reports JOIN priced USING (expense_id)
GROUP BY expense_id, amount_usd
HAVING reports >= 2
