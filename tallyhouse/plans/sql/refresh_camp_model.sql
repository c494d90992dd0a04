WITH
-- include: plans/summary
SELECT table_name, loaded, bad_value, orphan, duplicate FROM summary WHERE model_name = 'camp'
