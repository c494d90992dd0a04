WITH
-- include: expenses/register
SELECT *,
       CASE lower(rtrim(currency, ' ')) WHEN 'eur' THEN 1.16 WHEN 'inr' THEN 0.06 ELSE 1.00 END
           AS usd_rate
FROM register
