WITH counted AS (
    SELECT user_id,
           (SELECT count(*) FROM camp_users c
            WHERE u.user_id IN (c.primary_parent_id, c.secondary_parent_id)) AS children,
           (SELECT count(*) FROM camp_schedule WHERE staff_id = user_id) AS sessions,
           (SELECT count(*) FROM student_schedule WHERE student_id = user_id) AS enrolments,
           (SELECT count(*) FROM student_payments WHERE student_id = user_id) AS payments,
           (SELECT count(*) FROM student_consents WHERE student_id = user_id) AS consents
    FROM camp_users u
    WHERE NOT is_active
)
SELECT * FROM counted WHERE children + sessions + enrolments + payments + consents > 0
