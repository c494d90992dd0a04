"""Expense data model: employees claim expenses in reports, and issues are logged as exceptions."""

from tallyhouse.model.spec import Field, Kind, Model, Table

EMPLOYEE = Table(
    "employee",
    (
        Field("employee_id", Kind.ID),
        Field("first_name", Kind.TEXT, 50),
        Field("last_name", Kind.TEXT, 50),
        Field("email_address", Kind.TEXT, 30),
        Field("is_active_flag", Kind.BIT),
        Field("cost_center", Kind.INT),
        Field("employee_given_budget", Kind.MONEY),
        Field("manager_id", Kind.ID, required=False),
    ),
    key=("employee_id",),
    protected=("employee_given_budget",),
    delete_refusal="Employees are never deleted; clear their is_active_flag instead",
)

EXPENSE = Table(
    "expense",
    (
        Field("expense_id", Kind.ID),
        Field("is_deleted_flag", Kind.BIT, required=False),
        Field("expense_category", Kind.TEXT, 20),
        Field("attendees_count", Kind.INT),
        Field("expense_amount", Kind.MONEY),
        Field("expense_currency", Kind.TEXT, 10),
        Field("receipt_attach", Kind.BIT),
        Field("transaction_date", Kind.DATETIME),
    ),
    key=("expense_id",),
)

EXCEPTION = Table(
    "exception",
    (
        Field("exception_code", Kind.TEXT, 50),
        Field("exception_message", Kind.TEXT, 100),
        Field("severity_level", Kind.TEXT, 20),
        Field("expense_id", Kind.ID, required=False, parent="expense"),
    ),
)

REPORT = Table(
    "report",
    (
        Field("report_id", Kind.ID),
        Field("report_name", Kind.TEXT, 60),
        Field("report_purpose", Kind.TEXT, 60),
        Field("employee_id", Kind.ID, required=False, parent="employee"),
        Field("creation_date", Kind.DATETIME),
        Field("paid_date", Kind.DATETIME, required=False),
        Field("approve_date", Kind.DATETIME, required=False),
        Field("exception_count", Kind.INT, required=False),
        Field("is_receipt_attach", Kind.BIT, required=False),
        Field("is_receipt_required", Kind.BIT),
        Field("approve_by", Kind.TEXT, 50, required=False),
        Field("employee_amount_reimbursement", Kind.MONEY, required=False),
        Field("expense_id", Kind.ID, required=False, parent="expense"),
    ),
    key=("report_id",),
    identity=True,
)

EXPENSE_MODEL = Model("expense", (EMPLOYEE, EXPENSE, EXCEPTION, REPORT))
