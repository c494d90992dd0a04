-- The value of the literal "text" for a column of the given "kind" and "width", as text.
CASE
    WHEN kind = 'text' AND length(rtrim(text, ' ')) <= width THEN text
    WHEN kind = 'char' AND length(rtrim(text, ' ')) <= width THEN rpad(text, width, ' ')
    WHEN kind = 'bit' AND regexp_full_match(text, ' *-?[0-9]+ *')
        THEN (NOT regexp_full_match(text, ' *-?0+ *'))::VARCHAR
    WHEN kind = 'id' AND regexp_full_match(text, ' *-?[0-9]+ *')
        THEN try_cast(text AS BIGINT)::VARCHAR
    WHEN kind = 'int' AND regexp_full_match(text, ' *-?[0-9]+ *')
        THEN try_cast(text AS INTEGER)::VARCHAR
    WHEN kind = 'tinyint' AND regexp_full_match(text, ' *-?[0-9]+ *')
        THEN try_cast(try_cast(text AS INTEGER) AS UTINYINT)::VARCHAR
    WHEN kind = 'money' AND regexp_full_match(text, ' *-?[0-9]+(\.[0-9]+)? *')
        THEN try_cast(text AS DECIMAL(20, 2))::VARCHAR
    WHEN kind = 'uuid' AND regexp_full_match(text, ' *[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12} *', 'i')
        THEN upper(trim(text, ' '))
    WHEN kind = 'time' AND regexp_full_match(text, ' *([01][0-9]|2[0-3])(:[0-5][0-9]){2} *')
        THEN epoch(trim(text, ' ')::TIME)::INTEGER::VARCHAR
    WHEN kind = 'date' AND regexp_full_match(text, ' *[0-9]{4}(-[0-9]{1,2}){2} *')
            AND trim(text, ' ') >= '1753'
        THEN try_cast(trim(text, ' ') AS DATE)::VARCHAR
    WHEN kind IN ('datetime', 'stamp') AND trim(text, ' ') >= '1753' AND regexp_full_match(
            text, ' *[0-9]{4}(-[0-9]{1,2}){2}( ([01][0-9]|2[0-3])(:[0-5][0-9]){2})? *')
        THEN try_cast(trim(text, ' ') AS TIMESTAMP)::VARCHAR
    WHEN kind = 'stamp' AND regexp_full_match(text, ' *now(-[0-9]{1,4})? *')
        THEN (TIMESTAMP '2025-01-06 09:00:00'
              - to_days(('0' || regexp_extract(text, '[0-9]+'))::INTEGER))::VARCHAR
END
