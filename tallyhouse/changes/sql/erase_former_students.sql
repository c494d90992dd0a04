WITH parentage AS (
    SELECT user_id AS child_id, unnest([primary_parent_id, secondary_parent_id]) AS parent_id
    FROM camp_users
), students AS (
    SELECT user_id FROM camp_users
    ANTI JOIN parentage ON parent_id = user_id
    ANTI JOIN camp_schedule ON staff_id = user_id
    WHERE date_of_birth IS NOT NULL AND NOT is_active
), still_named (id) AS (
    SELECT parent_id FROM parentage ANTI JOIN students ON child_id = user_id
    UNION SELECT staff_id FROM camp_schedule
    UNION SELECT student_id FROM student_schedule
    UNION SELECT student_id FROM student_payments
    UNION SELECT student_id FROM student_consents
), erased AS (
    SELECT user_id, 'student' AS kind FROM students
    UNION ALL
    SELECT user_id, 'parent' FROM camp_users ANTI JOIN still_named ON id = user_id
    WHERE date_of_birth IS NULL AND start_date IS NULL
      AND user_id IN (SELECT parent_id FROM parentage JOIN students ON child_id = user_id)
)
SELECT user_id, kind,
       (SELECT count(*) FROM student_schedule WHERE student_id = user_id) AS enrolments,
       (SELECT count(*) FROM student_payments WHERE student_id = user_id) AS payments,
       (SELECT count(*) FROM student_consents WHERE student_id = user_id) AS consents
FROM erased
