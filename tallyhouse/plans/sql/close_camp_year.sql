WITH
-- include: plans/loaded
, students AS (
    SELECT v['student_id'] AS id, [v['primary_parent_id'], v['secondary_parent_id']] AS parents
    FROM loaded WHERE table_name = 'student'
), parentage AS (
    SELECT id AS child, unnest(parents) AS id FROM students
), former AS (
    SELECT id FROM students
    WHERE 'user' || id IN (SELECT id FROM loaded WHERE v['is_active'] = 'false')
    EXCEPT SELECT id FROM parentage
    EXCEPT SELECT v['staff_id'] FROM loaded WHERE table_name = 'schedule'
), gone AS (
    SELECT id FROM former
    UNION (
        SELECT id FROM parentage WHERE child IN (FROM former)
        EXCEPT SELECT id FROM parentage WHERE child NOT IN (FROM former)
        EXCEPT SELECT id FROM students
        EXCEPT SELECT v['staff_id'] FROM loaded WHERE table_name = 'staff'
    )
), old_sessions AS (
    SELECT v['schedule_id'] FROM loaded WHERE v['class_date'] LIKE '2022-%'
), fates AS (
    SELECT table_name,
           CASE WHEN coalesce(v['user_id'], v['student_id'], v['parent_id']) IN (FROM gone)
                    OR table_name = 'staff' AND v['staff_id'] IN (FROM gone)
                    THEN 'erased'
                WHEN v['schedule_id'] IN (FROM old_sessions) OR v['camp_year'] = '2022'
                    OR coalesce(v['permission_end_date'], v['release_end_date']) LIKE '2022-%'
                    THEN 'archived'
                ELSE 'remaining' END AS fate
    FROM loaded
)
SELECT table_name, count(fate) AS loaded, count(*) FILTER (fate = 'erased') AS erased,
       count(*) FILTER (fate = 'archived') AS archived,
       count(*) FILTER (fate = 'remaining') AS remaining
FROM declarations LEFT JOIN fates USING (table_name)
WHERE model_name = 'camp'
GROUP BY table_name
