-- The weekly use of each "resource_id" in "bookings".
sessions AS (
    SELECT *, date_trunc('week', class_date)::DATE AS week
    FROM bookings
    WHERE is_active AND resource_id IS NOT NULL AND end_time > start_time
), instants AS (
    SELECT DISTINCT resource_id, week, class_date, unnest([start_time, end_time])::BIGINT AS instant
    FROM sessions
), stretches AS (
    SELECT *, lead(instant) OVER (PARTITION BY resource_id, class_date ORDER BY instant) - instant AS length
    FROM instants
), occupied AS (
    SELECT resource_id, week, sum(length)::BIGINT AS occupied_seconds
    FROM stretches t
    SEMI JOIN sessions s ON s.resource_id = t.resource_id AND s.class_date = t.class_date
        AND start_time <= instant AND instant < end_time
    GROUP BY ALL
), visitors AS (
    SELECT resource_id, week, count(DISTINCT student_id) AS students
    FROM sessions LEFT JOIN student_schedule USING (schedule_id)
    GROUP BY ALL
), weekly_use AS (
    SELECT resource_id, week, count(*) AS sessions,
           sum(end_time::BIGINT - start_time)::BIGINT AS booked_seconds, occupied_seconds, students
    FROM sessions JOIN occupied USING (resource_id, week) JOIN visitors USING (resource_id, week)
    GROUP BY ALL
)
