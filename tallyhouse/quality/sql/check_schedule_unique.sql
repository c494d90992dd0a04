SELECT class_id, class_date, start_time, count(*) AS sessions, min(schedule_id) AS first_schedule_id
FROM camp_schedule
GROUP BY ALL
HAVING sessions > 1
