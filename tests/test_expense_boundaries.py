"""Boundary tests for expense jobs, using small inputs and hand-computed expected results."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from tallyhouse.changes.history import cost_center_history
from tallyhouse.expenses import (
    approvers,
    audit,
    exceptions,
    organization,
    publish,
    spend,
    workflow,
)
from tallyhouse.quality.profile import match_misspelt_categories
from tests.company import TODAY, days_ago, change, employee, expense, report
from tests.support import assert_rows, make_tables

ONE_MICROSECOND = timedelta(microseconds=1)


@pytest.fixture
def given(spark, company):
    return lambda **overrides: company | make_tables(spark, **overrides)


def claimed(*purchases):
    reports = [
        report(row["expense_id"], 1, row["expense_id"], 0, "1") for row in purchases
    ]
    return {"expenses": list(purchases), "expense_reports": reports}


def test_duplicate_expenses_are_at_most_72_hours_apart(spark, given):
    timestamps = [days_ago(6), days_ago(3), TODAY + ONE_MICROSECOND]
    purchases = [
        expense(n, "Taxi", "9", transaction_date=ts) for n, ts in enumerate(timestamps)
    ]
    soft_deleted = expense(
        7, "Taxi", "9", transaction_date=days_ago(1), is_deleted_flag=True
    )
    duplicates_df = audit.double_entered_expenses(
        spark, given(**claimed(*purchases, soft_deleted))
    )
    assert_rows(duplicates_df, [(1, 1, 0, 72 * 3600)])


def test_split_purchase_exceeds_limit_only_in_total(spark, given):
    amounts = {
        "at": ["250", "250"],
        "over": ["500", "0.01"],
        "whole": ["500.01", "1", "-5"],
    }
    pairs = [(category, amount) for category in amounts for amount in amounts[category]]
    tables = given(**claimed(*[expense(n, *pair) for n, pair in enumerate(pairs)]))
    expected = (1, days_ago(10).date(), "over", 2, Decimal("500.01"), 2)
    assert_rows(audit.split_purchases(spark, tables), [expected])


def test_overpayment_counts_only_paid_claims(spark, given):
    reports = [report(n, n, 1, 5, "30", paid_date=TODAY) for n in (2, 1)]
    tables = given(
        expense_reports=[*reports, report(3, 1, 1, 0, "30"), report(4, 1, 2, 0, "1")]
    )
    assert_rows(
        audit.multiple_claims(spark, tables), [(1, 3, 2, 1, 60, Decimal("19.75"))]
    )


def test_reimbursement_variance_uses_cent_precision(spark, given):
    payouts = ["11.61", "11.62", "11.60", "10.01", None]
    tables = given(
        expense_reports=[report(n, 1, 2, 0, amount) for n, amount in enumerate(payouts)]
    )
    variance_df = audit.reimbursement_variance(spark, tables).select(
        "report_id", "kind"
    )
    assert_rows(
        variance_df, [(1, "over"), (2, "under"), (3, "unconverted"), (4, "missing")]
    )


def test_claim_is_stale_only_after_365_days(spark, given):
    reports = [
        report(1, 1, 1, -355, "1"),
        report(2, 1, 1, 0, "1", creation_date=days_ago(-355) + ONE_MICROSECOND),
    ]
    exceptions_df = exceptions.detect_claim_exceptions(
        spark, given(expense_reports=reports)
    )
    assert_rows(exceptions_df, [(2, "stale_transaction", 1, False)])


def test_spend_equal_to_budget_is_within_budget(spark, given):
    reports = [
        report(n, n, 1, 0, amount)
        for n, amount in [(1, "100"), (2, "100.01"), (3, "59.76")]
    ]
    reports.append(report(4, 3, 1, 0, None, approve_by=None))
    reports.append(report(5, 4, 1, 0, "500", creation_date=datetime(2025, 1, 1)))
    utilization_df = spend.budget_utilization(spark, given(expense_reports=reports))
    expected = [(1, "within"), (2, "over"), (3, "at_risk"), (4, "within")]
    assert_rows(utilization_df.select("employee_id", "status"), expected)


def test_monthly_trend_fills_missing_months_and_resets_year_to_date(spark, given):
    timestamps = [datetime(2024, 1, 1) - ONE_MICROSECOND, datetime(2024, 2, 1)]
    reports = [
        report(n, 1, 1, 0, "5", creation_date=ts) for n, ts in enumerate(timestamps)
    ]
    assert_rows(
        spend.monthly_spend_trend(spark, given(expense_reports=reports)).drop(
            "cost_center"
        ),
        [
            (date(2023, 12, 1), 5, None, 5),
            (date(2024, 1, 1), 0, -5, 0),
            (date(2024, 2, 1), 5, 5, 5),
        ],
    )


def test_top_spenders_breaks_ties_by_employee_id(spark, given):
    tables = given(expense_reports=[report(n, n, 1, 0, "5") for n in (2, 1)])
    assert_rows(spend.top_spenders(spark, tables, places=1), [(10, 1, 1, 5, 0.5)])


def test_turnaround_includes_zero_and_excludes_negative_durations(spark, given):
    tables = given(expense_reports=[report(n, 1, 1, n, "1") for n in (-1, 0, 1, 2, 3)])
    expected = (10, "approval", 4, 86400, 3 * 86400, 3 * 86400)
    assert_rows(workflow.approval_turnaround(spark, tables), [expected])


def test_age_band_upper_bounds_are_inclusive(spark, given):
    reports = [report(age, 1, 1, age, "1") for age in (0, 7, 8, 30, 31, 90, 91)]
    reports.append(report(5, 1, 1, 5, "1", approve_date=TODAY - ONE_MICROSECOND))
    aging_df = workflow.pending_claims_aging(
        spark, given(expense_reports=reports), TODAY
    )
    expected = [("1-7", 1), ("8-30", 2), ("31-90", 2), ("91+", 1)]
    assert_rows(aging_df.select("age_band", "reports"), expected)


def test_backlog_carries_forward_earlier_claims_and_is_never_negative(spark, given):
    reports = [
        report(1, 1, 1, 9, "1"),
        report(2, 1, 1, 1, "1", approve_date=days_ago(5)),
    ]
    days = days_ago(1).date(), TODAY.date()
    backlog_df = workflow.daily_claim_backlog(
        spark, given(expense_reports=reports), *days
    )
    assert_rows(backlog_df, [(10, days[0], 1, 1, 1), (10, days[1], 0, 1, 0)])


def make_approved_reports(*approvals):
    return [
        report(n, employee_id, 1, 0, "1", approve_by=name)
        for n, (employee_id, name) in enumerate(approvals)
    ]


def test_approver_is_resolved_only_when_name_is_unique(spark, given):
    employee_rows = [
        employee(1),
        employee(2),
        employee(3),
        employee(4, last_name="NO3"),
    ]
    approvals = [
        (1, "kim no2 "),
        (2, "Kim No1"),
        (1, "Kim No3"),
        (3, "Kim No1"),
        (1, "Kim No"),
    ]
    tables = given(
        employees=employee_rows, expense_reports=make_approved_reports(*approvals)
    )
    assert_rows(
        approvers.resolve_approvers(spark, tables).select(
            "approver", "candidates", "employee_id"
        ),
        [
            ("kim no1", 1, 1),
            ("kim no2", 1, 2),
            ("kim no3", 2, None),
            ("kim no", 0, None),
        ],
    )
    assert_rows(approvers.reciprocal_approvals(spark, tables), [(1, 2, 1, 1, 1, 1)])
    assert_rows(
        approvers.match_misspelt_approvers(spark, tables).select(
            "full_name", "employees"
        ),
        [("kim no1", 1), ("kim no2", 1), ("kim no3", 2)],
    )


def test_management_chains_with_cycles_or_missing_managers(spark, given):
    managers = {1: 2, 2: 1, 3: 2, 4: 4, 5: 99, 6: None, 7: 6}
    approvals = [
        (3, "Kim No1"),
        (1, "Kim No1"),
        (1, "Kim No3"),
        (4, "Kim No4"),
        (98, "Kim No1"),
    ]
    tables = given(
        employees=[employee(n, manager_id=manager) for n, manager in managers.items()],
        expense_reports=make_approved_reports(*approvals),
    )
    statuses = ["loop", "loop", "below_loop", "loop", "broken", "top", "top"]
    chains_df = organization.management_chains(spark, tables)
    assert_rows(chains_df.select("employee_id", "status"), enumerate(statuses, start=1))
    rollup_df = organization.org_spend_rollup(spark, tables)
    assert_rows(
        rollup_df.select("employee_id", "team_size"),
        enumerate([3, 3, 1, 1, 1, 2, 1], start=1),
    )
    assert_rows(
        approvers.approver_in_chain(spark, tables).drop("approver_id"),
        [
            (0, "in_chain", 2),
            (1, "self", None),
            (2, "outside", None),
            (3, "self", None),
        ],
    )


def test_matched_category_must_be_ten_times_as_frequent_as_misspelling(spark, given):
    categories = ["Taxi"] * 10 + ["Taxy", "Tixa"] + ["Rail"] * 9 + ["Rails"]
    tables = given(
        expenses=[expense(n, name, "1") for n, name in enumerate(categories)]
    )
    assert_rows(match_misspelt_categories(spark, tables), [("taxy", "taxi", 1, 10)])


def test_cost_center_history_keeps_last_update_per_timestamp(spark, given):
    transfers = [(1, 5, 50), (2, 5, 60), (3, 4, 60), (4, 2, 10)]
    changes = [
        change(n, n, "update", 1, age, cost_center=center)
        for n, age, center in transfers
    ]
    history_df = cost_center_history(spark, given(employee_changes=changes)).where(
        "employee_id = 1"
    )
    expected = [
        (1, 10, None, days_ago(5)),
        (2, 60, days_ago(5), days_ago(2)),
        (3, 10, days_ago(2), None),
    ]
    assert_rows(history_df.drop("employee_id"), expected)


def test_literals_flag_loss_of_subsecond_precision(spark, given):
    purchases = [
        expense(n, "Taxi", "1", transaction_date=TODAY + n * ONE_MICROSECOND)
        for n in (0, 1)
    ]
    literals_df = publish.expenses_as_literals(spark, given(expenses=purchases))
    expected = [(str(TODAY), True), (str(TODAY), False)]
    assert_rows(literals_df.select("transaction_date", "exact"), expected)
