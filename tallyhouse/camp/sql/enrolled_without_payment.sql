WITH
-- include: camp/attended
, years AS (
    SELECT student_id, year(class_date)::INTEGER AS camp_year, count(*) AS sessions,
           min(class_date) AS first_class_date
    FROM attended
    GROUP BY ALL
)
SELECT y.*, count(payment_status_id) > 0 AS billed
FROM years y
LEFT JOIN student_payments p
    ON p.student_id = y.student_id AND rtrim(p.camp_year, ' ') = printf('%04d', y.camp_year)
GROUP BY ALL
HAVING count(*) FILTER (payment_status_id = 1) = 0
