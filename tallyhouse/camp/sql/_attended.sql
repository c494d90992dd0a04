attended AS (
    SELECT DISTINCT student_id, schedule_id, class_date, start_time, end_time
    FROM student_schedule JOIN camp_schedule USING (schedule_id)
    WHERE is_active
)
