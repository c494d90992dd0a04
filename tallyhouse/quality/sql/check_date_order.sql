WITH outcomes(table_name, rule, backwards) AS (
    SELECT 'expense_reports', 'approved_before_created', list(approve_date < creation_date)
    FROM expense_reports
    UNION ALL SELECT 'expense_reports', 'paid_before_approved', list(paid_date < approve_date)
    FROM expense_reports
    UNION ALL SELECT 'camp_users', 'updated_before_created', list(updated_date < created_date)
    FROM camp_users
    UNION ALL SELECT 'camp_schedule', 'updated_before_created', list(updated_date < created_date)
    FROM camp_schedule
    UNION ALL SELECT 'student_payments', 'updated_before_created', list(updated_date < created_date)
    FROM student_payments
    UNION ALL SELECT 'student_consents', 'updated_before_created', list(updated_date < created_date)
    FROM student_consents
    UNION ALL SELECT 'camp_users', 'ends_before_start', list(end_date < start_date)
    FROM camp_users
    UNION ALL SELECT 'student_consents', 'ends_before_start', list(end_date < start_date)
    FROM student_consents
    UNION ALL SELECT 'camp_schedule', 'ends_before_start', list(end_time < start_time)
    FROM camp_schedule
)
SELECT table_name, rule, coalesce(list_count(backwards), 0) AS checked,
       coalesce(len([outcome FOR outcome IN backwards IF outcome]), 0) AS violations
FROM outcomes
