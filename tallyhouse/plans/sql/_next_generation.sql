-- Judge every converted line against the keys that are known so far.
, keyed AS (
    SELECT *, line_id IN (SELECT line_id FROM needs ANTI JOIN known USING (row_key)) AS is_orphan
    FROM converted
    WHERE fault IS NULL
), ranked AS (
    SELECT *, row_key IS NOT NULL
              AND line_id > min(line_id) OVER (PARTITION BY is_orphan, row_key) AS repeats_key
    FROM keyed
)
SELECT line_id, row_key,
       CASE WHEN is_orphan THEN 'orphan' WHEN repeats_key THEN 'duplicate_key'
            WHEN table_name = 'schedule' AND line_id > min(line_id) OVER (
                PARTITION BY table_name, is_orphan, repeats_key,
                             value_of['class_id'], value_of['class_date'], value_of['start_time']
            ) THEN 'duplicate_slot' END AS refusal
FROM ranked
