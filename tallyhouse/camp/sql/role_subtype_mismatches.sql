WITH subtypes AS (
    SELECT user_id, role_ids, 'student' AS subtype, date_of_birth IS NOT NULL AS has_record,
           [5] AS roles
    FROM camp_users
    UNION ALL
    SELECT user_id, role_ids, 'parent', emergency_phone_number IS NOT NULL, [4] FROM camp_users
    UNION ALL
    SELECT user_id, role_ids, 'staff', start_date IS NOT NULL, [1, 2, 3] FROM camp_users
)
SELECT user_id, subtype, if(has_record, 'record_without_role', 'role_without_record') AS problem
FROM subtypes
WHERE has_record != coalesce(list_has_any(role_ids, roles), false)
