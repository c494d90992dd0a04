WITH
-- include: plans/loaded
, degrees AS (
    SELECT id, name,
           try_cast(regexp_extract(v[name], '^ *(-?[0-9]+(\.[0-9]+)?) *$', 1) AS DOUBLE) AS degrees
    FROM loaded, (VALUES ('latitude', 90), ('longitude', 180)) AS coordinates (name, highest)
    WHERE table_name = 'building' AND abs(degrees) <= highest
), sessions AS (
    SELECT s.v['schedule_id']::BIGINT AS schedule_id, s.v['class_date'] AS class_date,
           s.v['start_time']::BIGINT AS start_time, s.v['end_time']::BIGINT AS end_time,
           'building' || room.v['building_id'] AS building,
           (SELECT radians(degrees) FROM degrees WHERE id = building AND name = 'latitude') AS north,
           (SELECT radians(degrees) FROM degrees WHERE id = building AND name = 'longitude') AS east
    FROM loaded s LEFT JOIN loaded room ON room.id = 'room' || s.v['room_id']
    WHERE s.table_name = 'schedule' AND s.v['is_active'] = 'true'
), walks AS (
    SELECT sessions AS a,
           lead(sessions) OVER (
               PARTITION BY v['student_id'], class_date ORDER BY start_time, schedule_id
           ) AS b
    FROM loaded JOIN sessions ON schedule_id = v['schedule_id']::BIGINT
    WHERE table_name = 'student_schedule'
)
SELECT a.schedule_id AS from_schedule_id, b.schedule_id AS to_schedule_id, count(*) AS students,
       b.start_time - a.end_time AS gap_seconds,
       2 * 6371000 * asin(sqrt(
           sin((b.north - a.north) / 2) ^ 2
           + cos(a.north) * cos(b.north) * sin((b.east - a.east) / 2) ^ 2
       )) AS distance_m
FROM walks
WHERE a.building != b.building
GROUP BY ALL
