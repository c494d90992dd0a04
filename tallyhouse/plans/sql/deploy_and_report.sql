WITH
-- include: plans/verdicts
SELECT e.value_of['cost_center']::INTEGER AS cost_center,
       sum(r.value_of['employee_amount_reimbursement']::DECIMAL(20, 2)) AS spent
FROM verdicts r JOIN verdicts e ON e.value_of['employee_id'] = r.value_of['employee_id']
WHERE r.table_name = 'report' AND r.reason IS NULL AND e.table_name = 'employee' AND e.reason IS NULL
  AND r.value_of['approve_by'] IS NOT NULL
  AND r.value_of['creation_date']::TIMESTAMP BETWEEN '2024-01-01' AND '2025-01-06 09:00:00'
GROUP BY ALL
