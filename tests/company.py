"""A synthetic company dataset small enough to compute expected results by hand."""

from datetime import datetime, timedelta
from decimal import Decimal

TODAY = datetime(2024, 5, 20, 9)


def days_ago(days: int) -> datetime:
    return TODAY - timedelta(days)


def employee(employee_id: int, **values) -> dict:
    return {
        "employee_id": employee_id,
        "first_name": "Kim",
        "last_name": f"No{employee_id}",
        "email_address": f"kim{employee_id}@corp.example",
        "is_active_flag": True,
        "cost_center": 10,
        "employee_given_budget": Decimal(100),
        **values,
    }


def expense(
    expense_id: int, category: str, amount: str, currency: str = "USD", **values
) -> dict:
    return {
        "expense_id": expense_id,
        "is_deleted_flag": False,
        "expense_category": category,
        "attendees_count": 0,
        "expense_amount": Decimal(amount),
        "expense_currency": currency,
        "receipt_attach": True,
        "transaction_date": days_ago(10),
        **values,
    }


def report(
    report_id: int, employee_id, expense_id, age: int, amount: str | None, **values
) -> dict:
    return {
        "report_id": report_id,
        "report_name": f"Report {report_id}",
        "report_purpose": "Visit",
        "employee_id": employee_id,
        "creation_date": days_ago(age),
        "approve_date": TODAY,
        "approve_by": "Kim No1",
        "is_receipt_required": True,
        "employee_amount_reimbursement": amount and Decimal(amount),
        "expense_id": expense_id,
        **values,
    }


def feed_record(
    feed_id: int, expense_id: int | None, amount: str, age: int = 0, batch: int = 1
) -> dict:
    return {
        "feed_id": feed_id,
        "batch_id": batch,
        "sent_at": days_ago(age),
        "expense_id": expense_id,
        "expense_category": "Taxi",
        "attendees_count": "0",
        "expense_amount": amount,
        "expense_currency": "USD",
        "receipt_attach": "1",
        "transaction_date": "2024-5-1",
    }


def change(
    change_id: int, statement_id: int, kind: str, employee_id, age=0, **values
) -> dict:
    return {
        "change_id": change_id,
        "statement_id": statement_id,
        "issued_at": days_ago(age),
        "change_kind": kind,
        "employee_id": employee_id,
        "assigned_columns": list(values),
        **values,
    }


COMPANY_TABLES = {
    "employees": [
        employee(1),
        employee(2, manager_id=1),
        employee(3, cost_center=20, manager_id=1, is_active_flag=False),
        employee(4, cost_center=30, manager_id=3),
    ],
    "expenses": [
        expense(1, "Meal", "40.25"),
        expense(2, "meal ", "10.01", "eur "),
        expense(3, "Meals", "1000", "INR"),
        expense(4, "Hotel", "300", "SYP"),
        expense(5, "Hotel", "-80", " EUR", is_deleted_flag=True),
        expense(6, "", "5", is_deleted_flag=True),
    ],
    "expense_exceptions": [],
    "expense_reports": [
        report(1, 2, 1, 3, "40.25"),
        report(2, 2, 2, 1, "11.61", report_purpose="A purpose of 26 characters"),
        report(3, 3, 5, 3, "7", approve_by="", approve_date=None),
        report(4, 4, 3, 2, None),
        report(5, 2, 4, 2, "300", approve_by=None),
        report(6, None, 1, 2, "9"),
        report(7, 99, 1, 2, "9", approve_date=None),
    ],
}
