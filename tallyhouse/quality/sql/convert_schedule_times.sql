WITH
-- include: plans/cells
SELECT line_id,
       (max(value) FILTER (column_name = 'class_date'))::DATE AS class_date,
       (max(value) FILTER (column_name = 'start_time'))::INTEGER AS start_time,
       (max(value) FILTER (column_name = 'end_time'))::INTEGER AS end_time,
       end_time - start_time AS length_seconds
FROM cells
WHERE table_name = 'schedule'
GROUP BY line_id
