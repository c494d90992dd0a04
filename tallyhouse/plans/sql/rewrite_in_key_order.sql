WITH
-- include: plans/loaded
, numbered AS (
    SELECT *, row_number() OVER (PARTITION BY table_name ORDER BY line_id) AS serial FROM loaded
), parts AS (
    SELECT line_id, declared.model_name, table_name, strpos(definition, column_name) AS place,
           if(kind = 'identity', serial::VARCHAR, lower(rtrim(v[column_name], ' '))) AS part,
           if(kind IN ('text', 'char', 'date'), 0, try_cast(part AS BIGINT)) AS number
    FROM numbered JOIN declared USING (table_name) JOIN declarations USING (table_name)
    WHERE is_key OR kind = 'identity'
), keys AS (
    SELECT model_name, table_name, list(part ORDER BY place) AS row_key,
           list({number: number, part: part} ORDER BY place) AS sort_key
    FROM parts
    GROUP BY line_id, model_name, table_name
)
SELECT model_name, table_name, row_key,
       rank() OVER (PARTITION BY table_name ORDER BY sort_key) AS position
FROM keys
