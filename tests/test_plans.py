"""Tests for the physical plan properties that jobs need to scale to large tables."""

import re

import pytest

from tallyhouse.camp.timetable import staffing_gaps
from tallyhouse.changes.employees import preview_employee_deletes
from tallyhouse.expenses import (
    audit,
    exceptions,
    listings,
    publish,
    reports,
    spend,
    table_functions,
)
from tallyhouse.model import CAMP_MODEL, EXPENSE_MODEL
from tallyhouse.plans import verdicts
from tallyhouse.quality import keys
from tallyhouse.quality.raw_values import check_required_values
from tallyhouse.sources import open_tables
from tallyhouse.sources.folders import materialize
from tests.support import (
    LOW_SKEW_THRESHOLD_CONF,
    executed_plan,
    physical_plan,
    pushed_filters,
    session_settings,
)

pytestmark = pytest.mark.usefixtures("spread_out")


def test_spend_prunes_report_columns_and_pushes_down_filters(spark, sample_folder):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = executed_plan(reports.spend_by_cost_center(spark, sample_folder))
    [scan] = [line for line in plan.splitlines() if "expense_reports.parquet" in line]
    assert len(re.search(r"FileScan parquet \[(.*?)\]", scan)[1].split(",")) == 4
    assert (
        "IsNotNull(approve_by)" in scan and "GreaterThanOrEqual(creation_date" in scan
    )


@pytest.mark.parametrize(
    "job",
    [reports.expenses_in_usd, reports.employee_reimbursements, check_required_values],
)
def test_row_level_jobs_do_not_shuffle(spark, sample_folder, job):
    assert "ShuffleQueryStage" not in executed_plan(job(spark, sample_folder))


def test_table_function_pushes_down_id_filter_to_both_scans(spark, sample_folder):
    table_functions.register_table_functions(spark, sample_folder)
    period = "TIMESTAMP_NTZ '2024-01-01', TIMESTAMP_NTZ '2024-07-01'"
    filters = pushed_filters(
        spark.sql(f"SELECT * FROM employee_reimbursements({period}, 7)")
    )
    assert ["EqualTo(employee_id,7)" in scan for scan in filters] == [True, True]


@pytest.mark.parametrize(
    "job, key",
    [
        (listings.reports_with_claimants, "employee_id"),
        (listings.claimed_purchases, "employee_id"),
        (listings.claimed_purchases, "expense_id"),
        (preview_employee_deletes, "employee_id"),
    ],
)
def test_join_key_filter_is_pushed_down_to_both_scans(spark, sample_folder, job, key):
    filters = pushed_filters(job(spark, sample_folder).where(f"{key} = 7"))
    assert sum(f"EqualTo({key},7)" in scan for scan in filters) == 2


def test_foreign_keys_are_aggregated_before_anti_join(spark, sample_folder):
    plan = physical_plan(keys._find_missing_parents(open_tables(spark, sample_folder)))
    assert plan.count("Join") == 1 and plan.index("LeftAnti") < plan.index(
        "HashAggregate"
    )


def test_child_checks_depend_only_on_checks_that_can_reject_parent_rows():
    assert len(verdicts._passes(EXPENSE_MODEL.tables)) == 1

    passes = verdicts._passes(CAMP_MODEL.tables)
    pass_index = {
        (check, name): index
        for index, (checks, _) in enumerate(passes)
        for check, table_names in checks.items()
        for name in table_names
    }
    assert (
        pass_index["key", "user"]
        == pass_index["orphan", "parent"]
        < pass_index["orphan", "student"]
    )
    assert (
        pass_index["key", "schedule"]
        < pass_index["slot", "schedule"]
        < pass_index["orphan", "student_schedule"]
    )
    assert sorted(name for _, finished in passes for name in finished) == sorted(
        CAMP_MODEL.names
    )


def test_top_spenders_applies_window_group_limit_before_shuffle(spark, sample_folder):
    plan = executed_plan(spend.top_spenders(spark, sample_folder))
    assert re.search(r"WindowGroupLimit .* Partial", plan)


def claim_facts(spark, source):
    tables = open_tables(spark, source)
    return publish._join_claim_dimensions(tables["expense_reports"], tables)


def test_claim_facts_do_not_shuffle_timestamp_or_name_part_columns(
    spark, sample_folder
):
    shuffle_inputs = re.findall(
        r"Exchange .*\n(.*)", physical_plan(claim_facts(spark, sample_folder))
    )
    claim_inputs = [node for node in shuffle_inputs if "report_id" in node]
    assert len(claim_inputs) == 2 and all(
        "month#" in node and "state#" in node for node in claim_inputs
    )
    assert not re.search(r"(_date|_name)#\d+[,\]]", "".join(claim_inputs))


@pytest.fixture(scope="module")
def hot_tables(spark, sample_folder):
    """Skew the sample tables so one employee, expense and instructor each cover a third of rows."""
    tables = dict(open_tables(spark, sample_folder))
    for name, key_columns in {
        "expense_reports": ["employee_id", "expense_id"],
        "camp_schedule": ["staff_id"],
    }.items():
        df = tables[name]
        skew_exprs = [
            f"IF(hash({df.columns[0]}, '{column}') % 3 = 0, 7, {column}) AS {column}"
            for column in key_columns
        ]
        other_columns = [column for column in df.columns if column not in key_columns]
        tables[name] = materialize(
            df.selectExpr(*other_columns, *skew_exprs).repartition(8)
        )
    return tables


@pytest.mark.parametrize(
    "job, hot_joins",
    [
        (listings.claimed_purchases, 2),
        (reports.rejected_expenses, 2),
        (table_functions.sql_table_functions, 2),
        (exceptions.reconcile_exception_counts, 1),
        (exceptions.detect_claim_exceptions, 2),
        (audit.approval_state_conflicts, 2),
        (spend.spend_rollup, 2),
        (claim_facts, 2),
        (staffing_gaps, 1),
    ],
)
def test_aqe_splits_every_skewed_join(spark, hot_tables, job, hot_joins):
    skew_conf = {
        **LOW_SKEW_THRESHOLD_CONF,
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
    }
    with session_settings(spark, skew_conf):
        assert (
            executed_plan(job(spark, hot_tables)).count("Join(skew=true)") == hot_joins
        )
