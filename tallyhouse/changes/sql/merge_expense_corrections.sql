WITH
-- include: changes/corrected
SELECT * EXCLUDE (sent_at) FROM corrected
