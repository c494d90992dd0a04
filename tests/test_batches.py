"""Tests for incremental batch loading of raw lines."""

import pytest

from tallyhouse.errors import ChangeRefused
from tallyhouse.plans import batches, load
from tallyhouse.sources import Store
from tests.lines import line, with_line_ids
from tests.support import assert_rows, make_tables, values

FIRST_BATCH = [
    (line("report", employee_id=1), "loaded", 1),
    (line("employee", employee_id=1), "loaded", None),
    (line("report", employee_id=2), "orphan", None),
    (line("employee", employee_id="x"), "bad_value", None),
    (line("roles"), "loaded", None),
    (line("role_authorization", object_name="Fees"), "loaded", None),
    (line("schedule", schedule_id=1), "loaded", None),
    (line("roles") | {"model_name": "other"}, "unknown_table", None),
]
SECOND_BATCH = [
    (line("employee", employee_id="01"), "duplicate", None),
    (line("employee", employee_id=2), "loaded", None),
    (line("report", employee_id=1), "loaded", 2),
    (line("role_authorization", object_name="FEES "), "duplicate", None),
    (line("schedule", schedule_id=2), "duplicate", None),
    (line("notifications", schedule_id=1), "loaded", 1),
]


def test_batch_appends_are_incremental_and_idempotent(spark, target):
    lines = with_line_ids(*[record for record, *_ in FIRST_BATCH + SECOND_BATCH])
    source = make_tables(spark, load_rows=lines)
    expected = [
        (line_id, record["table_name"], 1 + (line_id > len(FIRST_BATCH)), *outcome)
        for line_id, (record, *outcome) in enumerate(
            FIRST_BATCH + SECOND_BATCH, start=1
        )
    ]
    for _ in range(2):
        assert_rows(
            batches.append_load_batches(spark, source, target, batches=2), expected
        )
    store = Store(spark, target)
    assert_rows(store["report"].select("report_id", "employee_id"), [(1, 1), (2, 1)])
    assert_rows(
        store[batches.QUARANTINE_TABLE].where("line_id = 9"),
        [(*lines[8].values(), "duplicate_key", 2)],
    )
    with pytest.raises(ChangeRefused, match="Batch 1 had 8 lines"):
        batches.append_batch(store, source["load_rows"], 1)


def test_rejects_replayed_batch_with_same_size_but_different_content(spark, target):
    def append_employees(*employees):
        lines = with_line_ids(*[line("employee", **fields) for fields in employees])
        batch_df = make_tables(spark, load_rows=lines)["load_rows"]
        return batches.append_batch(Store(spark, target), batch_df, 1)

    original = [{"employee_id": 1}, {"employee_id": 2, "manager_id": None}]
    append_employees(*original)
    for modified in ({"employee_id": 3}, {"employee_id": 2, "manager_id": 1}):
        with pytest.raises(ChangeRefused, match="Batch 1 had 2 lines, not these"):
            append_employees(original[0], modified)
    assert values(append_employees(*original), "outcome") == ["loaded", "loaded"]


def test_batch_appends_after_initial_load(spark, target):
    source = make_tables(
        spark, load_rows=with_line_ids(line("employee"), line("report", employee_id=1))
    )
    load.load_expense_model(spark, source, target)
    outcomes_df = batches.append_batch(Store(spark, target), source["load_rows"], 1)
    assert_rows(
        outcomes_df,
        [(1, "employee", 1, "duplicate", None), (2, "report", 1, "loaded", 2)],
    )


def test_single_batch_rejects_same_lines_as_dry_run(spark, odd_folder):
    rejected_df = batches.append_load_batches(spark, odd_folder, batches=1).where(
        "outcome != 'loaded'"
    )
    assert values(rejected_df, "line_id") == values(
        load.load_dry_run(spark, odd_folder), "line_id"
    )


def test_empty_input_returns_no_outcomes(spark, empty_folder):
    assert batches.append_load_batches(spark, empty_folder).isEmpty()
