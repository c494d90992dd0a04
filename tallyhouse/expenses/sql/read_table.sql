SELECT * FROM expenses
