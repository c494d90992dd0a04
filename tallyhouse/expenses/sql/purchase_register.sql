WITH
-- include: expenses/register
SELECT * FROM register
