WITH bookings AS (
    SELECT *, unnest(['room', 'staff']) AS resource, unnest([room_id, staff_id]) AS resource_id
    FROM camp_schedule
    WHERE is_active AND end_time > start_time
)
SELECT resource, resource_id, a.schedule_id AS first_schedule_id,
       b.schedule_id AS second_schedule_id, class_date,
       least(a.end_time, b.end_time)::BIGINT - greatest(a.start_time, b.start_time) AS overlap_seconds
FROM bookings a JOIN bookings b USING (resource, resource_id, class_date)
WHERE a.schedule_id < b.schedule_id AND overlap_seconds > 0
