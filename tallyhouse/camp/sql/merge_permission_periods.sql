-- A run starts at each start date whose eve no permission covers.
WITH permissions AS (
    SELECT student_id, type_id, start_date, end_date
    FROM student_consents
    WHERE consent_kind = 'permission' AND (end_date < start_date) IS NOT TRUE
), run_starts AS (
    SELECT DISTINCT student_id, type_id, start_date
    FROM permissions p
    ANTI JOIN permissions q ON q.student_id = p.student_id AND q.type_id = p.type_id
        AND q.start_date < p.start_date AND coalesce(q.end_date >= p.start_date - 1, true)
)
SELECT p.student_id, p.type_id, r.start_date,
       if(count(end_date) = count(*), max(end_date), NULL) AS end_date, count(*) AS permissions
FROM permissions p
ASOF JOIN run_starts r
    ON r.student_id = p.student_id AND r.type_id = p.type_id AND p.start_date >= r.start_date
GROUP BY p.student_id, p.type_id, r.start_date
