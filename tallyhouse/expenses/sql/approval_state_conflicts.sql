WITH tested AS (
    SELECT report_id, unnest([
        if(approve_by IS NOT NULL AND approve_date IS NULL, 'approver_without_date', NULL),
        if(approve_by IS NULL AND approve_date IS NOT NULL, 'date_without_approver', NULL),
        if(paid_date IS NOT NULL AND approve_date IS NULL, 'paid_unapproved', NULL),
        if(paid_date IS NOT NULL AND is_deleted_flag, 'paid_deleted_expense', NULL),
        if(paid_date IS NOT NULL AND NOT is_active_flag, 'paid_inactive_employee', NULL),
        if(is_receipt_attach != receipt_attach, 'receipt_mismatch', NULL)
    ]) AS conflict
    FROM expense_reports LEFT JOIN expenses USING (expense_id) LEFT JOIN employees USING (employee_id)
)
SELECT * FROM tested WHERE conflict IS NOT NULL
