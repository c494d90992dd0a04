WITH
-- include: plans/summary
SELECT model_name || '.' || table_name AS table_name, loaded AS row_count FROM summary
