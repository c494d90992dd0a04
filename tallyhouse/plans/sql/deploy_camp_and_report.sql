WITH
-- include: plans/loaded
SELECT e.v['student_id']::BIGINT AS student_id, e.v['schedule_id']::BIGINT AS schedule_id,
       pupil.v['first_name'] || ' ' || pupil.v['last_name'] AS student_name,
       s.v['class_date']::DATE AS class_date,
       s.v['start_time']::INTEGER AS start_time, s.v['end_time']::INTEGER AS end_time,
       class.v['class_name'] AS class_name, room.v['room_name'] AS room_name,
       building.v['building_name'] AS building_name,
       teacher.v['first_name'] || ' ' || teacher.v['last_name'] AS instructor,
       parent.v['emergency_phone_number'] AS emergency_phone_number
FROM loaded e
JOIN loaded s ON s.id = 'schedule' || e.v['schedule_id']
JOIN loaded pupil ON pupil.id = 'user' || e.v['student_id']
JOIN loaded student ON student.id = 'student' || e.v['student_id']
JOIN loaded parent ON parent.id = 'parent' || student.v['primary_parent_id']
LEFT JOIN loaded class ON class.id = 'class' || s.v['class_id']
LEFT JOIN loaded room ON room.id = 'room' || s.v['room_id']
LEFT JOIN loaded building ON building.id = 'building' || room.v['building_id']
LEFT JOIN loaded teacher ON teacher.id = 'user' || s.v['staff_id']
WHERE e.table_name = 'student_schedule' AND s.v['is_active'] = 'true'
