WITH bookings AS (SELECT *, staff_id AS resource_id FROM camp_schedule),
-- include: camp/weekly_use
SELECT resource_id AS staff_id, * EXCLUDE (resource_id) FROM weekly_use
