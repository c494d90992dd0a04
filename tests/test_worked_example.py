"""Tests for the five reports and the delete rules on a small dataset with hand-computed results."""

from decimal import Decimal

import pytest
from pyspark.sql.functions import expr

from tallyhouse.errors import ChangeRefused, ConstraintViolation
from tallyhouse.expenses import reports
from tallyhouse.expenses.table_functions import REIMBURSEMENTS_LAYOUT
from tallyhouse.model.expense import EMPLOYEE
from tallyhouse.operators.conform import conform_by_position
from tallyhouse.operators.constraints import count_references, reconcile_counts
from tallyhouse.operators.mutations import delete
from tests.company import days_ago, employee, expense, report
from tests.support import assert_rows, make_tables, values

# The cost centers of employees 1 to 11.
COST_CENTERS = [4256, 4258, 4260, 4262, 4264, 4258, 4264, 4262, 4258, 4262, 4260]

# Expenses 1 to 16: category, amount and optional currency (defaults to USD).
EXPENSES = [
    ("Meal", "100.75"),
    ("Travel", "400.25"),
    ("Meal", "69"),
    ("Hotel", "500"),
    ("Advertising", "500000"),
    ("Hotel", "900"),
    ("Fuel", "50"),
    ("Meal", "100", "SYP"),
    ("Trade Shows", "2500", "EUR"),
    ("Business Cards", "100", "EUR"),
    ("", "12500"),
    ("Office Supplies", "10000"),
    ("Software", "1000000"),
    ("Car Rental", "1000", "INR"),
    ("Meals", "10000"),
    ("Trainings", "1000", "EUR"),
]

# Reports 1 to 12: employee ID, expense ID, age in days, reimbursement (0 unless approved) and the
# length of report_purpose.
REPORTS = [
    (6, 1, 0, "0", 13),
    (7, 5, 0, "0", 19),
    (5, 7, 4, "50", 23),
    (10, 8, 3, "0", 26),
    (8, 10, 2, "0", 37),
    (7, 11, 1, "0", 42),
    (4, 15, 5, "0", 33),
    (9, 2, 3, "400.25", 31),
    (10, 3, 3, "69", 32),
    (6, 4, 3, "500", 14),
    (10, 9, 3, "2500", 38),
    (5, 13, 2, "1000000", 42),
]


def make_report(
    report_id, employee_id, expense_id, age_days, amount, purpose_length
) -> dict:
    overrides = {"report_purpose": "p" * purpose_length}
    overrides |= dict.fromkeys(["approve_by", "approve_date"] if amount == "0" else [])
    return report(report_id, employee_id, expense_id, age_days, amount, **overrides)


@pytest.fixture(scope="module")
def books(spark):
    return make_tables(
        spark,
        employees=[
            employee(n, cost_center=center) for n, center in enumerate(COST_CENTERS, 1)
        ],
        expenses=[expense(n, *row) for n, row in enumerate(EXPENSES, 1)],
        expense_reports=[make_report(n, *row) for n, row in enumerate(REPORTS, 1)],
    )


def test_row_counts(books):
    expected = {"expenses": 16, "employees": 11, "expense_reports": 12}
    assert values(reconcile_counts(books, expected), "ok") == [True] * 3


def test_spend_by_cost_center(spark, books):
    def get_spend(start, end):
        return reports.spend_by_cost_center(
            spark, books, days_ago(start), days_ago(end)
        )

    spend_three_days_ago = [(4258, Decimal("900.25")), (4262, 2569)]
    assert_rows(get_spend(5, 0), [*spend_three_days_ago, (4264, 1_000_050)])
    assert_rows(get_spend(3, 3), spend_three_days_ago)
    assert get_spend(1, 0).isEmpty() and get_spend(0, 5).isEmpty()


def test_reports_without_parameters(spark, books):
    assert (
        sum(values(reports.expenses_in_usd(spark, books), "expense_amount"))
        == 1_538_856
    )
    rejected_names = values(reports.rejected_expenses(spark, books), "report_name")
    assert rejected_names == [f"Report {report_id}" for report_id in (1, 2, 4, 5, 6, 7)]
    assert_rows(
        reports.frequent_expense_types(spark, books), [("Meal", 3), ("Hotel", 2)]
    )


def test_reimbursements_enforce_declared_schema(spark, books):
    def run_strict_report(employee_id):
        df = reports.employee_reimbursements(
            spark, books, employee_id, days_ago(5), days_ago(0)
        )
        return conform_by_position(df, REIMBURSEMENTS_LAYOUT, strict=True)

    assert_rows(
        run_strict_report(6).select("employee_code", "reimbursement"),
        [("6    ", 0), ("6    ", 500)],
    )
    assert run_strict_report(1).isEmpty()
    with pytest.raises(ConstraintViolation):
        run_strict_report(10)


def test_employee_delete_rules(books):
    employees_df = books["employees"]
    claimants_df = books["expense_reports"].select("employee_id")
    referenced_df = count_references(
        employees_df, "employee_id", reports=claimants_df
    ).where("reports > 0")
    assert values(referenced_df, "employee_id") == list(range(4, 11))
    assert (
        delete(
            employees_df, expr("employee_id = 99"), {}, EMPLOYEE.delete_refusal
        ).count()
        == 11
    )
    with pytest.raises(ChangeRefused):
        delete(employees_df, expr("employee_id = 11"), {}, EMPLOYEE.delete_refusal)
