SELECT lower(rtrim(uid, ' ')) AS uid, count(*) AS copies, min(user_id) AS first_user_id
FROM camp_users
GROUP BY 1
HAVING copies > 1
