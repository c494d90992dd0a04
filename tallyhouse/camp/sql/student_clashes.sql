WITH
-- include: camp/attended
SELECT student_id, a.schedule_id AS first_schedule_id, b.schedule_id AS second_schedule_id,
       class_date,
       least(a.end_time, b.end_time)::BIGINT - greatest(a.start_time, b.start_time) AS overlap_seconds
FROM attended a JOIN attended b USING (student_id, class_date)
WHERE a.schedule_id < b.schedule_id AND overlap_seconds > 0
