WITH
-- include: plans/verdicts
, loaded AS (
    SELECT table_name, value_of FROM verdicts
    WHERE reason IS NULL AND value_of['is_active'] IS DISTINCT FROM 'false'
)
SELECT u.value_of['user_id']::BIGINT AS user_id,
       lower(rtrim(a.value_of['object_name'], ' ')) AS object_name,
       list_sort(list(DISTINCT r.value_of['role_id']::INTEGER)) AS role_ids
FROM loaded m
JOIN loaded u ON u.table_name = 'user' AND u.value_of['user_id'] = m.value_of['user_id']
JOIN loaded r ON r.table_name = 'roles' AND r.value_of['role_id'] = m.value_of['role_id']
JOIN loaded a ON a.table_name = 'role_authorization' AND a.value_of['role_id'] = m.value_of['role_id']
WHERE m.table_name = 'map_user_role'
GROUP BY ALL
