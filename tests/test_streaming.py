"""Tests for streaming jobs, crashing each micro-batch between its store and checkpoint commits."""

from decimal import Decimal
from pathlib import Path

import pyarrow.parquet
import pytest
from pyspark.errors import StreamingQueryException

from tallyhouse.changes.feed import QUARANTINE_TABLE
from tallyhouse.changes.statements import REJECTED_STATEMENTS_TABLE
from tallyhouse.plans.arrange import compact_files
from tallyhouse.sources import Store, open_store
from tallyhouse.sources.folders import publish_text
from tallyhouse.streaming import (
    budgets,
    employees,
    enrolments,
    feed,
    matching,
    open_inbox,
    totals,
)
from tallyhouse.streaming.state import StatePartitioner
from tests.company import (
    TODAY,
    days_ago,
    change,
    employee,
    expense,
    feed_record,
    report,
)
from tests.support import arrow_table, assert_rows, make_tables, values


def publish_and_crash(*arguments):
    """Fail after the store commits the micro-batch but before Spark checkpoints it."""
    publish_text(*arguments)
    raise OSError("power cut")


@pytest.fixture
def deliver(spark, company, tmp_path, target, monkeypatch):
    """Write rows to the inbox, crash the job on that batch, restart it, and return the store."""

    def process_batch(job, static_tables=company, **rows_by_stream):
        for name, rows in rows_by_stream.items():
            folder = tmp_path / "inbox" / name
            folder.mkdir(parents=True, exist_ok=True)
            file = folder / f"{len(list(folder.iterdir()))}.parquet"
            pyarrow.parquet.write_table(arrow_table(name, rows), file)

        def run_job():
            streams = open_inbox(spark, tmp_path / "inbox")
            job(streams, open_store(spark, static_tables, target)).awaitTermination()

        with monkeypatch.context() as patch:
            patch.setattr("tallyhouse.sources.store.publish_text", publish_and_crash)
            with pytest.raises(StreamingQueryException, match="power cut"):
                run_job()
        run_job()
        return open_store(spark, static_tables, target)

    return process_batch


def test_feed_records_are_stored_exactly_once(deliver):
    records = [feed_record(1, None, "1"), feed_record(2, 5, "two")]
    deliver(feed.ingest_expense_feed, expense_feed=records * 2)
    store = deliver(
        feed.ingest_expense_feed,
        expense_feed=[*records, feed_record(0, 5, "3", age=999)],
    )
    assert values(store[feed.TYPED_RECORDS_TABLE], "feed_id") == [0, 1]
    quarantined_df = store[QUARANTINE_TABLE].select("feed_id", "reason")
    assert_rows(quarantined_df, [(2, "expense_amount unconvertible")])


def test_late_correction_does_not_overwrite_newer_correction(deliver):
    deliver(
        feed.upsert_expenses,
        expense_feed=[feed_record(2, 1, "2"), feed_record(3, 2, "3", age=5)],
    )
    late_batch = [
        feed_record(9, 1, "9", age=1),
        feed_record(4, 2, "4", age=5),
        feed_record(5, 50, "5"),
    ]
    late_batch.append(feed_record(6, 3, amount=""))
    expenses_df = feed.corrected_expenses(
        deliver(feed.upsert_expenses, expense_feed=late_batch)
    )
    corrected_df = expenses_df.select(
        "expense_id", "expense_amount", "corrected_at"
    ).dropna()
    assert_rows(corrected_df, [(1, 2, TODAY), (2, 4, days_ago(5)), (50, 5, TODAY)])
    assert expenses_df.count() == 7


def test_employee_changes_keep_latest_value_per_column(deliver):
    first_batch = [
        change(5, 1, "update", 2, cost_center=50),
        change(6, 2, "update", 2, employee_given_budget=Decimal(1)),
        change(7, 3, "delete", 1),
        change(8, 4, "delete", 99),
    ]
    late_batch = [change(9, 5, "update", 2, age=9, cost_center=60, manager_id=None)]
    deliver(employees.apply_employee_changes, employee_changes=first_batch)
    store = deliver(employees.apply_employee_changes, employee_changes=late_batch)
    assert_rows(
        employees.updated_employees(store).select(
            "cost_center", "manager_id", "updates"
        ),
        [(10, None, 0), (50, None, 2), (20, 1, 0), (30, 3, 0)],
    )
    assert values(store[REJECTED_STATEMENTS_TABLE], "statement_id") == [2, 3]


def test_late_report_updates_daily_spend_for_its_event_date(deliver):
    first_batch = [report(1, 1, 1, 400, "1"), report(2, 3, 1, 0, None)]
    late_batch = [report(3, 2, 1, 400, "2"), report(4, 99, 1, 400, "4")]
    deliver(totals.total_daily_spend, expense_reports=first_batch)
    store = deliver(totals.total_daily_spend, expense_reports=late_batch)
    expected = [(10, days_ago(400).date(), 2, 3), (20, TODAY.date(), 1, None)]
    assert_rows(store[totals.DAILY_SPEND_TABLE], expected)


def test_category_becomes_frequent_on_second_expense(deliver):
    first_batch = [
        expense(1, "taxi ", "1", transaction_date=TODAY),
        expense(2, "Rail", "1"),
    ]
    assert deliver(totals.count_expense_types, expenses=first_batch)[
        totals.FREQUENT_CATEGORIES_TABLE
    ].isEmpty()
    store = deliver(totals.count_expense_types, expenses=[expense(3, "Taxi", "1")])
    assert_rows(store[totals.FREQUENT_CATEGORIES_TABLE], [("taxi", "Taxi", 2, TODAY)])


def test_late_reports_update_retract_or_preserve_budget_alerts(deliver):
    first_batch = [report(n, n, 1, 5, "101") for n in (1, 2, 3)] + [
        report(4, 4, 1, 5, "100")
    ]
    store = deliver(budgets.raise_budget_alerts, expense_reports=first_batch)
    assert values(store[budgets.ALERTS_TABLE], "employee_id") == [1, 2, 3]
    late_batch = [
        report(5, 1, 1, 9, "150"),
        report(6, 2, 1, 9, "-1"),
        report(7, 3, 1, 1, "-500"),
        report(8, 4, 1, 5, "0.01"),
    ]
    assert_rows(
        deliver(budgets.raise_budget_alerts, expense_reports=late_batch)[
            budgets.ALERTS_TABLE
        ],
        [
            (1, 2024, 5, days_ago(9), 150),
            (3, 2024, 3, days_ago(5), 101),
            (4, 2024, 8, days_ago(5), Decimal("100.01")),
        ],
    )


def test_claims_match_regardless_of_arrival_order(deliver):
    first_batch = [
        report(1, 1, 2, 0, "1"),
        report(2, 1, 2, 11, "1"),
        report(3, None, 1, 10, "1"),
    ]
    late_batch = [
        report(4, 1, 1, -80, "1"),
        report(5, 1, 1, -81, "1"),
        report(6, 1, 99, 0, "1"),
    ]
    deliver(
        matching.match_claims,
        expense_reports=first_batch,
        expenses=[expense(1, "Taxi", "1")],
    )
    store = deliver(
        matching.match_claims,
        expense_reports=late_batch,
        expenses=[expense(2, "Rail", "2")],
    )
    assert_rows(
        store[matching.MATCHES_TABLE], [(1, 2, 1, 2), (3, 1, None, 1), (4, 1, 1, 1)]
    )
    assert values(store[matching.WAITING_REPORTS_TABLE], "report_id") == [6]


def test_student_is_counted_once_per_session(spark, deliver):
    camp_tables = make_tables(
        spark,
        camp_users=[
            {"user_id": n, "date_of_birth": days_ago(4000).date()} for n in (1, 2)
        ],
        camp_schedule=[{"schedule_id": n} for n in (1, 2)],
    )

    def enrol(*pairs):
        rows = [
            {"student_id": student, "schedule_id": session}
            for student, session in pairs
        ]
        return deliver(
            enrolments.count_session_heads, camp_tables, student_schedule=rows
        )

    enrol((1, 1), (1, 1), (1, 2), (9, 1))
    store = enrol((1, 1), (2, 1), (9, 1), (2, 9))
    assert_rows(store[enrolments.HEADCOUNTS_TABLE], [(1, 2), (2, 1)])
    expected_quarantined = [(9, 1, "unknown_student"), (2, 9, "unknown_session")]
    assert_rows(store[enrolments.QUARANTINE], expected_quarantined)


DISTANT_ID = 5 * matching.EXPENSES_PER_SLICE

ARRIVALS_BY_ID = {
    budgets.raise_budget_alerts: lambda n: {
        "expense_reports": [report(n, n, 1, 5, "101")]
    },
    matching.match_claims: lambda n: {
        "expense_reports": [report(n, 1, n, 0, "1"), report(n + 50, 1, n + 50, 0, "1")],
        "expenses": [expense(n, "Taxi", "1")],
    },
    feed.upsert_expenses: lambda n: {"expense_feed": [feed_record(n, n, "1")]},
    enrolments.count_session_heads: lambda n: {
        "student_schedule": [
            {"student_id": student, "schedule_id": n} for student in (1, 9)
        ]
    },
}


@pytest.mark.parametrize("job", ARRIVALS_BY_ID)
def test_batch_does_not_read_or_rewrite_unaffected_state_partitions(
    spark, deliver, target, job
):
    static_tables = make_tables(
        spark,
        employees=[employee(n) for n in (1, DISTANT_ID)],
        camp_users=[{"user_id": 1, "date_of_birth": TODAY.date()}],
        camp_schedule=[{"schedule_id": n} for n in (1, DISTANT_ID)],
    )
    initial_store = deliver(job, static_tables, **ARRIVALS_BY_ID[job](DISTANT_ID))
    initial_counts = {name: initial_store[name].count() for name in initial_store.files}
    original_contents = {
        file: file.read_bytes() for file in Path(target).rglob("*.parquet")
    }
    for file in original_contents:
        file.write_bytes(b"corrupted on purpose, so that reading it fails")

    store = deliver(job, static_tables, **ARRIVALS_BY_ID[job](1))
    for file, content in original_contents.items():
        file.write_bytes(content)
    for name, files in initial_store.files.items():
        assert set(files.folders) < set(store.files[name].folders)
        assert store[name].count() == 2 * initial_counts[name]


def test_compaction_leaves_one_folder_per_state_partition(spark, target):
    store = Store(spark, target)
    for start in range(5):
        with store.change() as txn:
            StatePartitioner(store, "id", 100).write(
                txn, "ids", spark.range(start, 200, 100)
            )
    compact_files(store)
    assert len(store.files["ids"].folders) == 2
    assert values(store["ids"], "id") == [*range(5), *range(100, 105)]
