WITH spenders AS (
    SELECT cost_center, employee_id, sum(employee_amount_reimbursement) AS spent
    FROM expense_reports JOIN employees USING (employee_id)
    WHERE approve_by IS NOT NULL AND employee_amount_reimbursement IS NOT NULL
    GROUP BY ALL
)
SELECT cost_center,
       row_number() OVER (center ORDER BY spent DESC, employee_id)::INTEGER AS position,
       employee_id, spent,
       spent::DOUBLE / nullif(sum(spent) OVER center, 0)::DOUBLE AS share
FROM spenders
WINDOW center AS (PARTITION BY cost_center)
QUALIFY position <= 5
