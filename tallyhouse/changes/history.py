"""Employee cost center history (SCD Type 2), derived from accepted updates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, max_by

from tallyhouse.changes.statements import (
    INITIAL_COST_CENTERS_TABLE,
    build_assignment_condition,
    filter_accepted_changes,
)
from tallyhouse.expenses.claims import get_approved_claims, get_cost_centers
from tallyhouse.functions.money import total
from tallyhouse.operators.joins import lookup, union_all
from tallyhouse.operators.ordering import (
    lead_value,
    position,
    lag_non_null,
    scan_groups,
)
from tallyhouse.sources import Source, Tables, open_store, open_tables
from tallyhouse.sources.folders import scratch_scope
from tallyhouse.sources.store import upsert_rows


def _get_initial_cost_centers(tables: Tables) -> DataFrame:
    """Return each employee's original cost center, even if updates have since been applied."""
    if INITIAL_COST_CENTERS_TABLE not in tables:
        return get_cost_centers(tables)
    return upsert_rows(
        get_cost_centers(tables), tables[INITIAL_COST_CENTERS_TABLE], ["employee_id"]
    )


def _get_cost_center_changes(tables: Tables) -> DataFrame:
    """Return each assigned ``cost_center`` with its ``valid_from`` timestamp.

    Ties on employee and timestamp are broken by the highest ``change_id``.
    """
    return (
        filter_accepted_changes(tables["employee_changes"], "update")
        .where(build_assignment_condition("cost_center"))
        .groupBy("employee_id", col("issued_at").alias("valid_from"))
        .agg(max_by("cost_center", "change_id").alias("cost_center"))
    )


@scratch_scope()
def cost_center_history(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Publish ``cost_center_history``: contiguous, non-overlapping periods for each employee.

    The first period has the initial cost center and a null ``valid_from``. Reassigning the
    current cost center does not start a new period.
    """
    store = open_store(spark, source, target)
    initial = _get_initial_cost_centers(store)
    states = union_all(
        [
            initial,
            lookup(
                _get_cost_center_changes(store), initial, "employee_id", "left_semi"
            ),
        ]
    )
    partition_by = ["employee_id"]
    order_by = ["valid_from"]
    period_starts = scan_groups(
        states, partition_by, order_by, before=lag_non_null("cost_center")
    ).where("cost_center IS DISTINCT FROM before")
    periods = scan_groups(
        period_starts,
        partition_by,
        order_by,
        version=position(),
        valid_to=lead_value("valid_from"),
    ).select("employee_id", "version", "cost_center", "valid_from", "valid_to")
    with store.change() as draft:
        draft.replace("cost_center_history", periods)
    return store["cost_center_history"]


def spend_by_cost_center_as_of(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate approved reimbursements by the employee's cost center as of report creation.

    Cost center changes and reports are unioned into one timeline per employee, and the latest
    change is forward-filled. A join would pair each of an employee's reports with each of their
    changes, which is expensive for high-volume employees.
    """
    tables = open_tables(spark, source)
    changes = _get_cost_center_changes(tables).withColumnsRenamed(
        {"valid_from": "time", "cost_center": "moved_to"}
    )
    reports = get_approved_claims(tables["expense_reports"]).selectExpr(
        "employee_id", "creation_date AS time", "report_id", "reimbursement"
    )
    # Changes have a null report_id, so they sort before reports with the same timestamp.
    timeline = scan_groups(
        union_all([changes, reports]),
        group=["employee_id"],
        order=["time", "report_id"],
        last_move=lag_non_null("moved_to"),
    )
    employee_totals = (
        timeline.where("report_id IS NOT NULL")
        .groupBy("employee_id", "last_move")
        .agg(count("*").alias("reports"), F.sum("reimbursement").alias("spent"))
    )
    initial = _get_initial_cost_centers(tables).toDF("employee_id", "stored")
    return (
        lookup(employee_totals, initial, "employee_id")
        .withColumn("cost_center", coalesce("last_move", "stored"))
        .groupBy("cost_center")
        .agg(
            F.sum("reports").alias("reports"),
            expr("sum(IF(cost_center = stored, 0, reports)) AS moved"),
            total("spent").alias("spent"),
        )
    )
