SELECT expense_category AS spelling, count(*) AS expenses,
       min(rtrim(spelling, ' ')) OVER (PARTITION BY lower(rtrim(spelling, ' '))) AS label
FROM expenses
GROUP BY spelling
