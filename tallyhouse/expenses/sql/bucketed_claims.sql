WITH
-- include: expenses/priced
SELECT report_id, expense_id, employee_id, first_name || ' ' || last_name AS employee,
       expense_category, amount_usd, employee_amount_reimbursement AS reimbursement,
       (SELECT count(*) FROM expense_exceptions AS x WHERE x.expense_id = priced.expense_id)
           AS exceptions
FROM expense_reports JOIN priced USING (expense_id) JOIN employees USING (employee_id)
