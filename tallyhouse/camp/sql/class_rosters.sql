WITH
-- include: camp/attended
SELECT schedule_id, student_id, first_name || ' ' || last_name AS student_name,
       (year(class_date) - year(date_of_birth)
        - if(strftime(class_date, '%m%d') < strftime(date_of_birth, '%m%d'), 1, 0))::INTEGER AS age,
       row_number() OVER (
           PARTITION BY schedule_id
           ORDER BY lower(rtrim(last_name, ' ')), lower(rtrim(first_name, ' ')), student_id
       ) AS position,
       count(*) OVER (PARTITION BY schedule_id) AS class_size
FROM attended JOIN camp_users ON user_id = student_id
WHERE date_of_birth IS NOT NULL
