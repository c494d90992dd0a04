WITH uses AS (
    SELECT lower(rtrim(expense_category, ' ')) AS category, count(*) AS expenses
    FROM expenses
    GROUP BY ALL
), places AS (
    SELECT a.category, b.category AS likely_category, a.expenses, b.expenses AS likely_expenses,
           unnest(range(length(a.category) + 1)) AS same
    FROM uses a JOIN uses b ON b.expenses >= 10 * a.expenses
)
SELECT DISTINCT * EXCLUDE (same)
FROM places
WHERE category[:same] = likely_category[:same]
  AND (category[same + 2:] IN (likely_category[same + 1:], likely_category[same + 2:])
       OR category[same + 1:] = likely_category[same + 2:])
