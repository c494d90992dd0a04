WITH RECURSIVE parenthood AS (
    SELECT s.user_id AS a, p.user_id AS b
    FROM camp_users s JOIN camp_users p ON p.user_id IN (s.primary_parent_id, s.secondary_parent_id)
    WHERE s.date_of_birth IS NOT NULL
), links AS MATERIALIZED (
    SELECT a, b FROM parenthood
    UNION SELECT b, a FROM parenthood
    UNION SELECT user_id, user_id FROM camp_users WHERE date_of_birth IS NOT NULL
), related AS (
    SELECT a, b FROM links
    UNION
    SELECT related.a, links.b FROM related JOIN links ON links.a = related.b
)
SELECT a AS user_id, min(b) AS household_id, count(*) AS members, count(date_of_birth) AS students
FROM related JOIN camp_users u ON u.user_id = b
GROUP BY a
