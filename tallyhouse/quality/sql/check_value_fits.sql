WITH
-- include: plans/cells
SELECT line_id, table_name, column_name,
       CASE WHEN width IS NOT NULL THEN 'too_wide'
            WHEN kind IN ('id', 'int', 'tinyint') AND regexp_full_match(text, ' *-?[0-9]+ *')
                OR kind = 'money' AND regexp_full_match(text, ' *-?[0-9]+(\.[0-9]+)? *')
                THEN 'out_of_range'
            ELSE 'unconvertible' END AS rule
FROM cells
WHERE text IS NOT NULL AND value IS NULL
