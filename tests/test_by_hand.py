"""Tests for listings, summaries and key checks on small datasets with hand-computed results."""

from datetime import date
from decimal import Decimal

import pytest

from tallyhouse.changes import employees
from tallyhouse.expenses import audit, exceptions, listings, spend
from tallyhouse.quality import audits, keys
from tests.company import TODAY, days_ago, change, expense
from tests.support import assert_rows, make_tables, values

DAY = TODAY.date()


@pytest.mark.parametrize(
    "job, arguments, expected",
    [
        (listings.reports_awaiting_approval, [], [3, 7]),
        (listings.reports_with_approver, [], [1, 2, 3, 4, 6, 7]),
        (listings.reports_of_period, [days_ago(3), days_ago(3)], [1, 3]),
        (listings.reports_of_period, [days_ago(1), days_ago(3)], []),
        (listings.reports_to_follow_up, [], [1, 2, 4, 5, 6]),
        (listings.reports_with_claimants, [], [1, 2, 3, 4, 5]),
    ],
)
def test_report_listings(spark, company, job, arguments, expected):
    assert values(job(spark, company, *arguments), "report_id") == expected


def test_purchase_listings(spark, company):
    expected_eur = [(days_ago(10), 2, "meal ", Decimal("10.01"), "eur ")]
    assert_rows(listings.purchases_in_currency(spark, company, "Eur"), expected_eur)
    assert listings.purchases_in_currency(spark, company, None).isEmpty()
    rates_df = listings.applied_exchange_rates(spark, company).where("usd_rate != 1")
    assert values(rates_df, "currency") == ["INR", "eur "]
    assert_rows(
        listings.claimed_purchases(spark, company).select(
            "report_id", "cost_center", "category"
        ),
        [
            (1, 10, "Meal"),
            (2, 10, "meal "),
            (3, 20, "Hotel"),
            (4, 30, "Meals"),
            (5, 10, "Hotel"),
        ],
    )


def test_report_aggregates(spark, company):
    reimbursed = [(2, Decimal("351.86")), (3, 7), (4, None), (99, 9), (None, 9)]
    assert_rows(listings.reimbursed_per_claimant(spark, company), reimbursed)
    purposes = [("visit", 6, 5), ("a purpose of 26 characters", 1, 1)]
    assert_rows(listings.approvals_per_purpose(spark, company), purposes)
    assert_rows(
        listings.frequent_claimants(spark, company, 1),
        [(2, 3), (3, 1), (4, 1), (99, 1)],
    )
    assert_rows(listings.frequent_claimants(spark, company, 3), [(2, 3)])


def test_accruals_exclude_deleted_and_claimed_expenses(spark, company):
    purchases = [
        expense(1, "Claimed", "1"),
        expense(7, "Deleted", "1", is_deleted_flag=True),
        expense(8, "Open", "10", "EUR", is_deleted_flag=None),
    ]
    accrued_df = spend.unclaimed_expenses(
        spark, company | make_tables(spark, expenses=purchases)
    )
    assert_rows(accrued_df, [(8, "Open", days_ago(10), Decimal("11.6"))])


def test_exposure_by_currency(spark, company):
    expected = [
        ("usd", 2, Decimal("45.25"), Decimal("45.25"), True),
        ("eur", 1, Decimal("10.01"), Decimal("11.6116"), True),
        ("inr", 1, 1000, 60, True),
        ("syp", 1, 300, 300, False),
        (" eur", 1, -80, -80, False),
    ]
    month_start = date(2024, 5, 1)
    assert_rows(
        spend.currency_exposure(spark, company),
        [(month_start, *row) for row in expected],
    )


def test_exception_summary_deduplicates_expenses_per_code(spark, company):
    recorded = [("A", 4), ("a ", 4), ("A", 3), ("A", 99), ("B", None)]
    low_severity = {"severity_level": "Low"}
    rows = [
        {"exception_code": code, "expense_id": n, **low_severity}
        for code, n in recorded
    ]
    source = company | make_tables(spark, expense_exceptions=rows)
    expected = [("a", "low", 4, 1, 2, 360), ("b", "low", 1, 1, 0, 0)]
    assert_rows(exceptions.exception_summary(spark, source), expected)


def test_outliers_require_exceeding_three_iqrs_and_minimum_group_size(spark):
    amounts = [*["10"] * 9, *["20"] * 9, "50", "50.01"]
    purchases = [expense(n, "Taxi", amount) for n, amount in enumerate(amounts)]
    purchases += [
        expense(100 + n, "Rail", amount) for n, amount in enumerate(amounts[1:])
    ]
    outliers_df = audit.amount_outliers(spark, make_tables(spark, expenses=purchases))
    assert_rows(outliers_df, [(19, Decimal("50.01"), 10, 20)])


def test_delete_requests_are_previewed_and_applied_as_soft_deletes(spark, company):
    requests = enumerate(
        [(1, 2, 1), (1, 2, 5), (2, 2, 3), (2, 3, 3), (3, 99, 0), (3, None, 0)]
    )
    changes = [
        change(n, statement, "delete", emp_id, age)
        for n, (statement, emp_id, age) in requests
    ]
    source = company | make_tables(spark, employee_changes=changes)
    preview_df = employees.preview_employee_deletes(spark, source)
    assert_rows(
        preview_df.select("statement_id", "last_name"),
        [(1, "No2"), (2, "No2"), (2, "No3")],
    )
    updated_df = employees.deactivate_instead_of_delete(spark, source)
    assert_rows(
        updated_df.select("employee_id", "is_active_flag", "deactivated_at"),
        [(1, True, None), (2, False, days_ago(5)), (3, False, None), (4, True, None)],
    )


def test_batch_reconciliation_uses_deduplicated_counts(spark):
    records = [(1, 1, 2), (1, 1, 2), (2, 1, 2), (3, 2, 2), (4, 3, 0), (5, 4, None)]
    feed = [
        dict(zip(["feed_id", "batch_id", "batch_rows"], record)) for record in records
    ]
    assert_rows(
        audits.reconcile_batch_counts(spark, make_tables(spark, expense_feed=feed)),
        [
            (1, 2, 3, 2, "ok"),
            (2, 2, 1, 1, "short"),
            (3, 0, 1, 1, "over"),
            (4, None, 1, 1, "undeclared"),
        ],
    )


def test_detects_duplicate_primary_keys_and_schedule_slots(spark):
    def make_payment(year):
        return {"student_id": 1, "payment_status_id": 2, "camp_year": year}

    def make_consent(kind):
        return {"student_id": 1, "consent_kind": kind, "type_id": 1, "start_date": DAY}

    def make_session(schedule_id, class_id):
        return {
            "schedule_id": schedule_id,
            "class_id": class_id,
            "class_date": DAY,
            "start_time": 0,
        }

    source = make_tables(
        spark,
        student_schedule=[{"student_id": 1, "schedule_id": n} for n in (1, 1, 1, 2)],
        student_payments=[
            make_payment("24"),
            make_payment("24  "),
            make_payment(" 24"),
        ],
        student_consents=[make_consent("release"), make_consent("permission")],
        camp_schedule=[
            make_session(3, None),
            make_session(2, None),
            make_session(1, 5),
        ],
    )
    duplicates_df = keys.check_primary_keys(spark, source).select(
        "table_name", "copies", "versions"
    )
    assert_rows(duplicates_df, [("student_schedule", 3, 1), ("student_payments", 2, 2)])
    assert_rows(keys.check_schedule_unique(spark, source), [(None, DAY, 0, 2, 2)])


def test_counts_foreign_key_references_to_inactive_users(spark):
    child = {
        "user_id": 4,
        "is_active": True,
        "primary_parent_id": 1,
        "secondary_parent_id": 1,
    }
    source = make_tables(
        spark,
        camp_users=[child, *[{"user_id": n, "is_active": False} for n in (1, 2, 3)]],
        camp_schedule=[{"staff_id": n} for n in (1, None)],
        student_schedule=[{"student_id": n} for n in (2, 2, 4)],
        student_payments=[{"student_id": 2}],
        student_consents=[{"student_id": 99}],
    )
    assert_rows(
        keys.check_delete_restrict(spark, source),
        [(1, 1, 1, 0, 0, 0), (2, 0, 0, 2, 1, 0)],
    )
