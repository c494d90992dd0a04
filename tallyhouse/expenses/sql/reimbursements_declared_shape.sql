WITH narrowed AS (
    SELECT report_id,
           if(length(employee_id::VARCHAR) <= 5, rpad(employee_id::VARCHAR, 5, ' '), NULL)
               AS employee_code,
           if(length(rtrim(report_purpose, ' ')) <= 25, report_purpose, NULL) AS report_purpose,
           employee_amount_reimbursement AS reimbursement
    FROM expense_reports JOIN employees USING (employee_id)
    WHERE creation_date BETWEEN TIMESTAMP '2023-04-01' AND TIMESTAMP '2024-09-30'
)
SELECT *, employee_code IS NOT NULL AND report_purpose IS NOT NULL AS fits FROM narrowed
