SELECT row_number() OVER (ORDER BY s.updated_date, schedule_id) AS notification_id, schedule_id,
       false AS notify_status, s.updated_date AS created_date,
       count(DISTINCT primary_parent_id) AS recipients
FROM camp_schedule s
LEFT JOIN student_schedule USING (schedule_id)
LEFT JOIN camp_users ON user_id = student_id AND date_of_birth IS NOT NULL
WHERE s.updated_date > s.created_date
GROUP BY schedule_id, s.updated_date
