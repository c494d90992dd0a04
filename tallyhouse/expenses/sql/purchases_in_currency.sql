WITH
-- include: expenses/register
SELECT * FROM register WHERE lower(rtrim(currency, ' ')) = 'eur'
