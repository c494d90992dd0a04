WITH
-- include: expenses/policy_breaches
SELECT * FROM breaches
