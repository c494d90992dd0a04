WITH
-- include: plans/cells
SELECT line_id, table_name, column_name FROM cells WHERE is_required AND text IS NULL
