WITH held(table_name, column_name, parent, id) AS (
    SELECT 'expense_reports', 'employee_id', 'employee', employee_id FROM expense_reports
    UNION ALL SELECT 'expense_reports', 'expense_id', 'expense', expense_id FROM expense_reports
    UNION ALL SELECT 'expense_exceptions', 'expense_id', 'expense', expense_id FROM expense_exceptions
    UNION ALL SELECT 'camp_users', 'primary_parent_id', 'parent', primary_parent_id FROM camp_users
    UNION ALL SELECT 'camp_users', 'secondary_parent_id', 'parent', secondary_parent_id FROM camp_users
    UNION ALL SELECT 'camp_schedule', 'staff_id', 'staff', staff_id FROM camp_schedule
    UNION ALL SELECT 'student_schedule', 'schedule_id', 'session', schedule_id FROM student_schedule
    UNION ALL SELECT 'student_schedule', 'student_id', 'student', student_id FROM student_schedule
    UNION ALL SELECT 'student_payments', 'student_id', 'student', student_id FROM student_payments
    UNION ALL SELECT 'student_consents', 'student_id', 'student', student_id FROM student_consents
), existing(parent, id) AS (
    SELECT 'employee', employee_id FROM employees
    UNION ALL SELECT 'expense', expense_id FROM expenses
    UNION ALL SELECT 'session', schedule_id FROM camp_schedule
    UNION ALL SELECT 'parent', user_id FROM camp_users WHERE emergency_phone_number IS NOT NULL
    UNION ALL SELECT 'staff', user_id FROM camp_users WHERE start_date IS NOT NULL
    UNION ALL SELECT 'student', user_id FROM camp_users WHERE date_of_birth IS NOT NULL
)
SELECT table_name, column_name, id AS missing_id, count(*) AS child_rows
FROM held ANTI JOIN existing USING (parent, id)
WHERE id IS NOT NULL
GROUP BY ALL
