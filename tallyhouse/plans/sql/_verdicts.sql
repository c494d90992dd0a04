-- include: plans/cells
, converted AS MATERIALIZED (
    SELECT line_id, table_name, map(list(column_name), list(value)) AS value_of,
           table_name || ':' || string_agg(lower(rtrim(value, ' ')), ':' ORDER BY column_name)
               FILTER (is_key) AS row_key,
           CASE WHEN bool_or(is_required AND text IS NULL) THEN 'missing'
                WHEN bool_or(text IS NOT NULL AND value IS NULL) THEN 'bad_literal' END AS fault
    FROM cells
    GROUP BY line_id, table_name
), needs AS MATERIALIZED (
    SELECT line_id, parent || ':' || value AS row_key FROM cells WHERE row_key IS NOT NULL
),
-- No chain of foreign keys is longer than four tables, so four passes settle every line.
pass_1 AS (
    WITH known AS (SELECT '' AS row_key)
    -- include: plans/next_generation
), pass_2 AS (
    WITH known AS (SELECT row_key FROM pass_1 WHERE refusal IS NULL)
    -- include: plans/next_generation
), pass_3 AS (
    WITH known AS (SELECT row_key FROM pass_2 WHERE refusal IS NULL)
    -- include: plans/next_generation
), pass_4 AS (
    WITH known AS (SELECT row_key FROM pass_3 WHERE refusal IS NULL)
    -- include: plans/next_generation
), verdicts AS MATERIALIZED (
    SELECT line_id, model_name, lines.table_name, value_of,
           CASE WHEN NOT is_declared THEN 'unknown_table' WHEN NOT is_well_formed THEN 'malformed'
                ELSE coalesce(fault, refusal) END AS reason
    FROM lines LEFT JOIN converted USING (line_id) LEFT JOIN pass_4 USING (line_id)
)
