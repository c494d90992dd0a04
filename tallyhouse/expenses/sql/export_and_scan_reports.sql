SELECT * FROM expense_reports
