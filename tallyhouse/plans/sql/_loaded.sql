-- include: plans/verdicts
, loaded AS MATERIALIZED (
    SELECT line_id, table_name, value_of AS v, table_name || value_of[table_name || '_id'] AS id
    FROM verdicts
    WHERE reason IS NULL
)
