"""Tests for checks that minimize reads using observed metrics, runtime filters and subqueries."""

import pytest

from tallyhouse.changes.previews import delete_blockers
from tallyhouse.errors import ConstraintViolation
from tallyhouse.expenses.publish import snapshot_tables
from tallyhouse.operators.constraints import Check, count_references
from tallyhouse.operators.control_totals import compute_control_totals
from tallyhouse.quality.audits import broken_keys, warning_signs
from tallyhouse.sources import Store
from tallyhouse.sources.folders import materialize
from tallyhouse.sources.layouts import Layout
from tallyhouse.sources.tables import literal_table
from tests.support import (
    assert_rows,
    physical_plan,
    plan_metrics,
    pushed_filters,
    scanned_rows,
    session_settings,
)

# Disable automatic broadcast joins and allow runtime Bloom filters even on small tables.
BLOOM_FILTER_JOIN_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.optimizer.runtime.bloomFilter.applicationSideScanSizeThreshold": "0",
}


def test_snapshot_counts_and_copies_input_in_one_pass(spark, company, target):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    expenses_df = company["expenses"]
    source = company | {
        "expenses": expenses_df.mapInArrow(count_rows, expenses_df.schema)
    }
    row_counts = {
        "employees": 4,
        "expenses": 6,
        "expense_exceptions": 0,
        "expense_reports": 7,
    }
    reconciliation_df = snapshot_tables(spark, source, target, declared=row_counts)
    assert_rows(
        reconciliation_df,
        [(name, count, count, True) for name, count in row_counts.items()],
    )
    assert rows_read.value == 6
    assert_rows(Store(spark, target)["expenses"], expenses_df)


@pytest.mark.parametrize(
    "fault, declared, message",
    [
        (lambda df: df.limit(6), None, "expense_reports has 6 rows, not 7"),
        (lambda df: df.replace("Hotel", "Motel"), None, "^expenses has other values"),
        (lambda df: df, {"employees": 5}, "employees has 4 rows, not 5"),
    ],
)
def test_snapshot_is_rejected_on_control_total_mismatch(
    spark, company, target, monkeypatch, fault, declared, message
):
    original_write = Layout.write
    monkeypatch.setattr(
        Layout, "write", lambda self, df, path: original_write(self, fault(df), path)
    )
    with pytest.raises(ConstraintViolation, match=message):
        snapshot_tables(spark, company, target, declared=declared)
    assert list(Store(spark, target)) == []


def test_control_totals_ignore_row_order_but_not_duplicates_or_null_positions(spark):
    row_a = ("a", None, ["b", None])
    row_b = ("c", "d", None)
    variants = {
        "plain": [row_a, row_b],
        "reversed": [row_b, row_a],
        "null moved": [(None, "a", ["b", None]), row_b],
        "null moved within a list": [("a", None, [None, "b"]), row_b],
        "one twice": [row_a, row_a],
        "the other twice": [row_b, row_b],
    }
    schema = "x string, y string, z array<string>"
    tables = {
        name: literal_table(spark, rows, schema) for name, rows in variants.items()
    }
    totals = compute_control_totals(tables, tables)
    assert totals["plain"] == totals["reversed"] and len(set(totals.values())) == 5


@pytest.mark.parametrize(
    "settings, sign",
    [({}, "LeftSemi, BuildRight"), (BLOOM_FILTER_JOIN_CONF, "might_contain")],
)
def test_unmatched_child_rows_are_filtered_before_shuffle(spark, settings, sign):
    children_df = materialize(
        spark.range(60_000).selectExpr("IF(id % 3 = 0, 1000, id) AS parent")
    )
    parents_df = spark.range(1000, 60_000, 1000)
    filtered_children_df = children_df.where("parent > 1000")
    with session_settings(spark, settings):
        counts_df = count_references(
            parents_df, "id", first=children_df, second=filtered_children_df
        )
        assert (
            sum(
                "LessThanOrEqual(parent,59000)" in scan
                for scan in pushed_filters(counts_df)
            )
            == 2
        )
        assert (
            sum(plan_metrics(counts_df, "ShuffleExchangeExec", "shuffleRecordsWritten"))
            < 300
        )
        assert sign in physical_plan(counts_df)
    other_counts = [
        (n, int(n % 3 > 0), int(n % 3 > 0)) for n in range(2000, 60_000, 1000)
    ]
    assert_rows(counts_df, [(1000, 20_001, 0), *other_counts])


def test_delete_blockers_are_listed_by_referencing_column(spark, company):
    assert_rows(delete_blockers(spark, company), [(5, "report.expense_id", 1)])
    employee_blockers_df = delete_blockers(
        spark, company, "employee", "first_name = 'KIM'"
    )
    assert_rows(employee_blockers_df.drop("referrer"), [(2, 3), (3, 1), (4, 1)])
    assert delete_blockers(spark, company, "expense.report", "true").isEmpty()


def test_existence_checks_are_lazy_and_short_circuit_on_first_match(spark):
    tables = {"numbers": materialize(spark.range(400_000, numPartitions=8))}
    tracker = spark.sparkContext.statusTracker()
    job_group = "building the plan"
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", job_group)
    present_df, absent_df = (
        warning_signs(
            spark, tables, [Check("numbers", "remainder", f"id % 10 = {remainder}")]
        )
        for remainder in (3, 11)
    )
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert tracker.getJobIdsForGroup(job_group) == []
    assert scanned_rows(present_df) <= 8 * 4096 and scanned_rows(absent_df) == 400_000
    assert [present_df.first().is_present, absent_df.first().is_present] == [
        True,
        False,
    ]


def test_only_violated_foreign_key_is_flagged(spark, company):
    violations_df = broken_keys(spark, company).where("is_broken")
    assert_rows(violations_df, [("report", "employee_id_exists", True)])
