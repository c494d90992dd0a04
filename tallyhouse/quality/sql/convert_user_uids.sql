WITH
-- include: plans/cells
SELECT line_id, value AS uid,
       CASE WHEN value IS NOT NULL THEN 'valid' WHEN text IS NULL THEN 'missing'
            ELSE 'invalid' END AS status,
       nullif(count(value) OVER (PARTITION BY value), 0) AS holders
FROM cells
WHERE table_name = 'user' AND column_name = 'uid'
