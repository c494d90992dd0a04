WITH
-- include: changes/updated_employees
SELECT * EXCLUDE (updates) FROM updated_employees
