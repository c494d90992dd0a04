WITH
-- include: plans/verdicts
SELECT line_id, model_name, table_name, reason FROM verdicts WHERE reason IS NOT NULL
