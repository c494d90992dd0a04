"""Verify shuffle elimination and data skipping per layout, using query plans and scan metrics."""

import re
from datetime import datetime
from itertools import pairwise
from pathlib import Path

import pyarrow.parquet
import pytest
from pyspark.sql.functions import col, expr, input_file_name, lit

from tallyhouse.changes import edits
from tallyhouse.changes.housekeeping import retract_exceptions
from tallyhouse.cli import main
from tallyhouse.errors import ChangeRefused, ConstraintViolation, RowsInUse
from tallyhouse.expenses import listings, reports, serving
from tallyhouse.plans import arrange
from tallyhouse.plans.typed_load import store_typed_tables
from tallyhouse.sources import Store, open_store, open_tables
from tallyhouse.sources.layouts import IdRanges, Sorted
from tallyhouse.sources.reads import read_equal, read_keys
from tallyhouse.sources.tables import literal_table
from tests.company import employee
from tests.support import (
    assert_rows,
    executed_plan,
    physical_plan,
    pushed_filters,
    scanned_rows,
    make_tables,
    values,
)

MARCH = datetime(2024, 3, 1), datetime(2024, 3, 31, 12)


def shuffle_keys(df) -> set[str]:
    return set(re.findall(r"Exchange hashpartitioning\((\w+)", physical_plan(df)))


def ids(spark, column, *id_values):
    return literal_table(spark, zip(id_values), f"{column} bigint")


@pytest.fixture(scope="module")
def bucketed(spark, sample_folder, tmp_path_factory):
    target = str(tmp_path_factory.mktemp("bucketed"))
    serving.bucketed_claims(spark, sample_folder, target)
    return open_store(spark, sample_folder, target)


@pytest.fixture
def model(spark, company, target):
    return store_typed_tables(open_store(spark, company, target))


@pytest.mark.usefixtures("spread_out")
def test_bucketed_joins_avoid_shuffle_on_expense_id(spark, sample_folder, bucketed):
    claims = serving.bucketed_claims(spark, sample_folder, bucketed.root)
    assert Store(spark, bucketed.root).version == 1
    assert shuffle_keys(claims) == {"employee_id"}

    baseline, optimized = (
        listings.claimed_purchases(spark, source)
        for source in (sample_folder, bucketed)
    )
    assert shuffle_keys(baseline) - shuffle_keys(optimized) == {"expense_id"}
    assert_rows(optimized, baseline)
    joined = bucketed["expense_reports"].join(bucketed["expenses"], "expense_id")
    assert not re.search(r"Exchange|Sort \[", executed_plan(joined))


@pytest.mark.usefixtures("spread_out")
def test_rejected_expenses_uses_bucketed_join(spark, sample_folder, bucketed):
    baseline, optimized = (
        reports.rejected_expenses(spark, source) for source in (sample_folder, bucketed)
    )
    assert shuffle_keys(baseline) - shuffle_keys(optimized) == {"expense_id"}
    assert any("IsNull(approve_date)" in scan for scan in pushed_filters(optimized))
    assert_rows(optimized, baseline)


@pytest.mark.usefixtures("spread_out")
def test_key_filter_prunes_each_table_to_one_bucket(spark, sample_folder, bucketed):
    filtered = serving.bucketed_claims(spark, sample_folder, bucketed.root).where(
        "expense_id = 12"
    )
    assert (
        sum("EqualTo(expense_id,12)" in scan for scan in pushed_filters(filtered)) == 3
    )
    assert physical_plan(filtered).count("SelectedBucketsCount: 1 out of 8") == 3


@pytest.mark.usefixtures("spread_out")
def test_hot_keys_are_excluded_from_buckets_but_still_joined(
    spark, sample_folder, target
):
    tables = dict(open_tables(spark, sample_folder))
    skewed_key = expr(
        "CASE report_id % 4 WHEN 0 THEN 12 WHEN 1 THEN NULL ELSE expense_id END"
    )
    tables["expense_reports"] = tables["expense_reports"].withColumn(
        "expense_id", skewed_key
    )
    serving.bucketed_claims(spark, tables, target)

    store = open_store(spark, tables, target)
    bucketed_df, hot_key_df = store.scans(
        "expense_reports", store.files["expense_reports"]
    )
    assert_rows(hot_key_df.select("expense_id").distinct(), [(12,), (None,)])
    sizes = values(bucketed_df.groupBy(input_file_name()).count(), "count")
    assert len(sizes) == 8 and sizes[-1] < 1.3 * sizes[0]
    assert_rows(
        *[listings.claimed_purchases(spark, source) for source in (store, tables)]
    )


@pytest.mark.usefixtures("spread_out")
def test_catalog_tables_stay_bucketed_after_insert_and_update(spark, model):
    options = "--tables expense.report expense.expense --key expense_id --buckets 3"
    main(["bucket_tables", "--store", model.root, *options.split()])
    store = Store(spark, model.root)
    store.attach()
    edits.insert_into(
        store, "report", store["report"].where("report_id = 1").drop("report_id")
    )
    edits.update_where(store, "expense", "expense_id = 1", attendees_count=lit(9))

    joined = spark.table("expense.report").join(
        spark.table("expense.expense"), "expense_id"
    )
    assert not shuffle_keys(joined)
    assert values(joined.where("attendees_count = 9"), "report_id") == [1, 6, 7]


def test_employee_and_date_filter_skips_most_row_groups(spark, sample_folder, target):
    statement = serving.employee_statement(spark, sample_folder, target, 7, *MARCH, 100)
    store = open_store(spark, sample_folder, target)
    baseline, optimized = (
        reports.employee_reimbursements(spark, source, 7, *MARCH)
        for source in (sample_folder, store)
    )
    stored = store["expense_reports"]
    # Scan at most 4 of 85 row groups: two for the month and two shared with other employees.
    assert 0 < statement.count() <= scanned_rows(statement) <= 400
    assert stored.where("employee_id = 7").count() > 800
    assert (
        scanned_rows(optimized) - scanned_rows(statement)
        == scanned_rows(baseline) - stored.count()
    )
    assert_rows(optimized, baseline)

    # Each row group's min/max range covers nearly all report IDs, so only Bloom filters can prune.
    mid_id = values(stored, "report_id")[4000]
    assert 0 < scanned_rows(stored.where(col("report_id") == mid_id)) <= 400
    assert (
        scanned_rows(stored.where(col("report_id").between(mid_id, mid_id + 1))) > 7000
    )


def test_date_filter_skips_row_groups_outside_range(spark, sample_folder, target):
    daily_claims = serving.daily_claims_of_period(
        spark, sample_folder, target, *MARCH, 100
    )
    baseline, optimized = (
        listings.reports_of_period(spark, source, *MARCH)
        for source in (sample_folder, open_store(spark, sample_folder, target))
    )
    assert (
        scanned_rows(daily_claims) == scanned_rows(optimized) <= baseline.count() + 200
    )
    assert scanned_rows(baseline) > 10 * scanned_rows(optimized)
    assert_rows(optimized, baseline)


def test_normalized_text_filter_skips_non_matching_row_groups(
    spark, sample_folder, target
):
    statement = serving.category_statement(
        spark, sample_folder, target, "TAXI  ", *MARCH, 100
    )
    assert 0 < statement.count() <= scanned_rows(statement) <= 400

    tables = open_tables(spark, sample_folder)
    store = open_store(spark, sample_folder, target)
    baseline, optimized = (
        read_equal(t, "expenses", expense_category="tAxi") for t in (tables, store)
    )
    assert len(set(values(optimized, "expense_category"))) > 1
    assert (
        scanned_rows(optimized) <= baseline.count() + 200 < scanned_rows(baseline) / 5
    )
    assert_rows(optimized, baseline)
    assert read_equal(store, "expenses", expense_category=None).isEmpty()

    # This absent currency is within every row group's min/max, so only the Bloom filter can prune.
    assert scanned_rows(listings.purchases_in_currency(spark, store, "no money")) <= 400
    assert_rows(
        *[listings.purchases_in_currency(spark, source) for source in (store, tables)]
    )


def test_sorted_table_is_reused_across_statements(spark, company, target):
    for category in ("meal", "hotel"):
        serving.category_statement(spark, company, target, category)
    assert Store(spark, target).version == 1


def test_text_sorted_table_is_queryable_after_update_and_via_catalog(spark, model):
    with pytest.raises(ValueError, match="expense has no column colour"):
        arrange.sort_table(model, "expense.expense", ["expense_id"], ["colour"])
    arrange.sort_table(
        model, "expense.expense", ["expense_category"], ["expense_currency"]
    )
    edits.update_where(
        model, "expense", "expense_id = 3", expense_category=lit("MEAL ")
    )
    assert values(
        read_equal(model, "expense", expense_category="meal"), "expense_id"
    ) == [1, 2, 3]
    model.attach()
    assert spark.table("expense.expense").columns == model["expense"].columns


def test_delete_by_keys_ignores_case_and_trailing_spaces(spark, model):
    arrange.partition_by_ids(model, "expense.report", "report_id", width=2)
    before = set(model.files["report"].folders)
    keys = [(1, "KIM NO1  "), (1, "kim no1"), (2, " Kim No1"), (5, None)]
    keys = literal_table(spark, keys, "report_id bigint, approve_by string")
    deleted = edits.delete_by_keys(model, "report", keys)
    assert_rows(deleted.select(keys.columns), [(1, "Kim No1")])
    assert values(model["report"], "report_id") == [2, 3, 4, 5, 6]
    assert len(before - set(model.files["report"].folders)) == 1


@pytest.mark.usefixtures("spread_out")
def test_read_keys_uses_dynamic_partition_pruning(spark, sample_folder, target):
    store = open_store(spark, sample_folder, target)
    arrange.ensure_layouts(store, expenses=IdRanges("expense_id", 500))
    keys = ids(spark, "expense_id", 12, 12, 15, 7001, None, -5, 10**7)
    matched = read_keys(store, "expenses", keys)
    assert "dynamicpruningexpression(_range" in physical_plan(matched)
    assert len(store.files["expenses"].folders) > 15
    assert scanned_rows(matched) < 1100
    assert_rows(matched, store["expenses"].where("expense_id IN (12, 15, 7001)"))


def test_delete_by_keys_enforces_constraints_and_rewrites_only_matching_partitions(
    spark, model
):
    arrange.partition_by_ids(model, "expense.expense", "expense_id", width=2)
    before = model.files["expense"]
    unclaimed_ids = ids(spark, "expense_id", 6, 6, 77)
    with pytest.raises(RowsInUse, match="report.expense_id"):
        edits.delete_by_keys(model, "expense", ids(spark, "expense_id", 6, 1))
    with pytest.raises(ChangeRefused, match="never deleted"):
        edits.delete_by_keys(model, "employee", ids(spark, "employee_id", 1))
    with pytest.raises(ValueError, match="cannot be named by report_id"):
        edits.delete_by_keys(model, "expense", ids(spark, "report_id", 1))
    preview = edits.delete_by_keys(model, "expense", unclaimed_ids, preview=True)
    assert model.files["expense"] == before

    assert_rows(edits.delete_by_keys(model, "expense", unclaimed_ids), preview)
    assert values(model["expense"], "expense_id") == [1, 2, 3, 4, 5]
    assert model.files["expense"].folders == before.folders[:3]


def test_update_and_delete_by_predicate_rewrite_only_matching_partitions(model):
    arrange.partition_by_ids(model, "expense.report", "report_id", width=2)
    before = set(model.files["report"].folders)
    with pytest.raises(ConstraintViolation, match="expense_id_exists"):
        edits.update_where(model, "report", "approve_by = ''", expense_id=lit(99))
    edits.update_where(model, "report", "approve_by = ''", approve_by=lit("Lee"))
    edits.delete_where(model, "report", "approve_by IS NULL")
    assert len(before) == 4 and len(before & set(model.files["report"].folders)) == 2
    expected = [(n, "Lee" if n == 3 else "Kim No1") for n in (1, 2, 3, 4, 6)]
    assert_rows(model["report"].select("report_id", "approve_by"), expected)


def test_retract_exceptions_is_idempotent(spark, company, target):
    exceptions = [
        {"exception_code": "late", "expense_id": n} for n in (1, 5, 5, 6, 99, None)
    ]
    source = company | make_tables(spark, expense_exceptions=exceptions)
    assert values(retract_exceptions(spark, source, target, width=2), "expense_id") == [
        5,
        5,
        6,
    ]
    assert retract_exceptions(spark, source, target, width=2).isEmpty()
    store = Store(spark, target)
    assert_rows(
        store["expense_exceptions"].select("expense_id"), [(1,), (99,), (None,)]
    )
    assert store["retracted_exceptions"].count() == 3


@pytest.mark.usefixtures("spread_out")
def test_sorted_files_have_disjoint_key_ranges_and_allow_data_skipping(
    spark, sample_folder, target
):
    store = store_typed_tables(open_store(spark, sample_folder, target))
    new_employee = make_tables(spark, employees=[employee(-1)])["employees"]
    edits.insert_into(store, "expense.employee", new_employee)
    positions = arrange.sort_by_keys(store, rows_per_group=50).where(
        "table_name = 'employee'"
    )

    files = [
        Path(file.removeprefix("file://")) for file in store["employee"].inputFiles()
    ]
    keys = sorted(
        pyarrow.parquet.read_table(file)["employee_id"].to_pylist() for file in files
    )
    stored_keys = [key for file_keys in keys for key in file_keys]
    assert len(files) > 1 and all(
        first < second for first, second in pairwise(stored_keys)
    )
    ranks = [([str(key)], rank) for rank, key in enumerate(stored_keys, 1)]
    assert_rows(positions.select("row_key", "position"), ranks)

    edits.update_where(store, "report", "paid_date IS NULL", exception_count=lit(0))
    assert scanned_rows(store["report"].where("report_id BETWEEN 4000 AND 4040")) <= 150


def test_rewrite_that_alters_data_is_not_committed(spark, model, monkeypatch):
    def write_corrupted(layout, df, path, write=Sorted.write):
        return write(layout, df.replace("Hotel", "hotel"), path)

    monkeypatch.setattr(Sorted, "write", write_corrupted)
    with pytest.raises(ConstraintViolation, match="^expense has other values"):
        arrange.sort_by_keys(model)
    assert Store(spark, model.root).files == model.files
