SELECT report_id, creation_date, creation_date - INTERVAL 365 DAY AS oldest_claimable
FROM expense_reports
