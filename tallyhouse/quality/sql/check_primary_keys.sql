WITH counted AS (
    SELECT 'student_schedule' AS table_name, student_id, schedule_id,
           count(*) AS copies, count(DISTINCT t) AS versions
    FROM student_schedule t GROUP BY ALL
    UNION ALL BY NAME
    SELECT 'student_payments' AS table_name, student_id, payment_status_id,
           lower(rtrim(camp_year, ' ')) AS camp_year, count(*) AS copies, count(DISTINCT t) AS versions
    FROM student_payments t GROUP BY ALL
    UNION ALL BY NAME
    SELECT 'student_consents' AS table_name, student_id, consent_kind, type_id, start_date,
           count(*) AS copies, count(DISTINCT t) AS versions
    FROM student_consents t GROUP BY ALL
)
SELECT * EXCLUDE (copies, versions), copies, versions FROM counted WHERE copies > 1
