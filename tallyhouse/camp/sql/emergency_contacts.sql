WITH calls AS (
    SELECT s.user_id, p.first_name || ' ' || p.last_name AS name,
           regexp_replace(p.emergency_phone_number, '[^0-9]', '', 'g') AS digits,
           row_number() OVER (
               PARTITION BY s.user_id ORDER BY p.user_id IS DISTINCT FROM s.primary_parent_id
           ) AS turn
    FROM camp_users s JOIN camp_users p ON p.user_id IN (s.primary_parent_id, s.secondary_parent_id)
    WHERE p.emergency_phone_number IS NOT NULL
)
SELECT s.user_id AS student_id, first_name || ' ' || last_name AS student_name,
       a.name AS first_contact, a.digits AS first_phone,
       b.name AS second_contact, b.digits AS second_phone
FROM camp_users s
LEFT JOIN calls a ON a.user_id = s.user_id AND a.turn = 1
LEFT JOIN calls b ON b.user_id = s.user_id AND b.turn = 2
WHERE date_of_birth IS NOT NULL
