SELECT lower(rtrim(report_purpose, ' ')) AS purpose, count(*) AS reports,
       count(approve_by) AS approved
FROM expense_reports
GROUP BY purpose
