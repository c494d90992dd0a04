WITH
-- include: expenses/priced
SELECT report_id, round(amount_usd, 2)::DECIMAL(38, 2) AS expected,
       employee_amount_reimbursement AS reimbursed, reimbursed - expected AS difference,
       CASE WHEN reimbursed IS NULL THEN 'missing' WHEN reimbursed = expense_amount THEN 'unconverted'
            WHEN difference > 0 THEN 'over' ELSE 'under' END AS kind
FROM expense_reports JOIN priced USING (expense_id)
WHERE approve_by IS NOT NULL AND (reimbursed IS NULL OR difference != 0)
