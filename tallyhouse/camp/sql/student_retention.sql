WITH years AS (
    SELECT DISTINCT student_id, year(class_date)::INTEGER AS camp_year,
           min(camp_year) OVER (PARTITION BY student_id) AS first_year
    FROM student_schedule JOIN camp_schedule USING (schedule_id)
), intakes AS (
    SELECT first_year, count(DISTINCT student_id) AS intake FROM years GROUP BY first_year
)
SELECT first_year, camp_year, count(*) AS students, count(*) / intake AS share
FROM years JOIN intakes USING (first_year)
GROUP BY first_year, camp_year, intake
