WITH sessions AS (
    SELECT *, is_active AND year(class_date) = 2024 AS is_due FROM camp_schedule
), copies AS (
    SELECT moved.*
    FROM (SELECT * REPLACE (class_date + 364 AS class_date) FROM sessions WHERE is_due) AS moved
    ANTI JOIN sessions AS held
        ON held.class_id IS NOT DISTINCT FROM moved.class_id
        AND held.class_date = moved.class_date AND held.start_time = moved.start_time
    QUALIFY moved.schedule_id = min(moved.schedule_id) OVER (
        PARTITION BY moved.class_id, moved.class_date, moved.start_time
    )
), highest AS (
    SELECT max(schedule_id)
    FROM (SELECT schedule_id FROM sessions UNION ALL SELECT schedule_id FROM student_schedule)
)
SELECT schedule_id, class_id, room_id, staff_id, class_date, start_time, end_time,
       is_active AND NOT is_due AS is_active, created_date,
       if(is_due, TIMESTAMP '2025-01-06 09:00:00', updated_date) AS updated_date,
       NULL::BIGINT AS source_schedule_id
FROM sessions
UNION ALL
SELECT (FROM highest) + row_number() OVER (ORDER BY schedule_id), class_id, room_id, user_id,
       class_date, start_time, end_time, true, TIMESTAMP '2025-01-06 09:00:00',
       TIMESTAMP '2025-01-06 09:00:00', schedule_id
FROM copies
LEFT JOIN camp_users AS staff
    ON user_id = staff_id AND staff.is_active AND start_date <= class_date
    AND (end_date < class_date) IS NOT TRUE
