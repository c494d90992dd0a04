"""Publish tables and export files for downstream systems."""

from collections.abc import Mapping, Sequence
from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count,
    date_format,
    expr,
    lit,
    sort_array,
    zeroifnull,
)

from tallyhouse.errors import ConstraintViolation
from tallyhouse.expenses.claims import to_claims, with_amount_usd
from tallyhouse.functions.clock import timestamp_literal, truncate_to_month
from tallyhouse.functions.labels import first_matching_label
from tallyhouse.functions.literals import format_literal
from tallyhouse.functions.text import normalise_text, full_name
from tallyhouse.model import Field, Kind
from tallyhouse.model.expense import EXPENSE, REPORT
from tallyhouse.operators.conform import conform_by_position
from tallyhouse.operators.control_totals import copy_with_totals, verify_control_totals
from tallyhouse.operators.joins import lookup
from tallyhouse.sources import Source, Tables, open_store, open_tables
from tallyhouse.sources.delimited import read_delimited, write_delimited
from tallyhouse.sources.folders import new_scratch_path
from tallyhouse.sources.layouts import Partitioned
from tallyhouse.sources.tables import EXPENSE_TABLES, literal_table

EMPLOYEE_LAYOUT = (
    Field("employee_code", Kind.CHAR, 5),
    Field("employee", Kind.CHAR, 25),
    Field("cost_center", Kind.CHAR, 6),
)
CLAIM_STATES = {"paid": "paid_date IS NOT NULL", "approved": "approve_date IS NOT NULL"}


def snapshot_tables(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    names: Sequence[str] = EXPENSE_TABLES,
    declared: Mapping[str, int] | None = None,
) -> DataFrame:
    """Copy tables into a store as one version, and compare source and target row counts.

    Each source is read once, with its row count and checksum computed during the copy. Nothing is
    published unless the re-read copies match these control totals and any ``declared`` row counts.
    """
    tables = open_tables(spark, source)
    with open_store(spark, {}, target).change() as txn:
        source_totals = copy_with_totals(txn, {name: tables[name] for name in names})
        for name, expected_count in (declared or {}).items():
            if source_totals[name].rows != expected_count:
                raise ConstraintViolation(
                    f"{name} has {source_totals[name].rows} rows, not {expected_count}"
                )
        target_totals = verify_control_totals(txn, source_totals)
    row_counts = [
        (name, source_totals[name].rows, target_totals[name].rows) for name in names
    ]
    comparison = literal_table(
        spark, row_counts, "table_name string, expected bigint, actual bigint"
    )
    return comparison.withColumn("ok", expr("expected = actual"))


def expenses_as_literals(spark: SparkSession, source: Source) -> DataFrame:
    """Serialise expenses as literals in the feed's input format, for export to another site.

    Literals do not support fractional seconds, so these are truncated and ``exact`` is then false.
    """
    literals = {
        field.name: format_literal(col(field.name), field.kind)
        for field in EXPENSE.value_fields
    }
    is_exact = expr("extract(SECOND FROM transaction_date) % 1 = 0")
    return open_tables(spark, source)["expenses"].withColumns(
        {**literals, "exact": is_exact}
    )


def fixed_width_employees(
    spark: SparkSession, source: Source, strict: bool = False
) -> DataFrame:
    """Pad employee fields into fixed-width text columns, flagging values that overflow."""
    employees = open_tables(spark, source)["employees"].select(
        "employee_id",
        col("employee_id").alias("code"),
        full_name().alias("name"),
        "cost_center",
    )
    return conform_by_position(
        employees, EMPLOYEE_LAYOUT, keep=["employee_id"], strict=strict
    )


def export_and_scan_reports(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Export reports as delimited files partitioned by month, and read them back losslessly.

    ``target`` must not exist yet.
    """
    output_path = target or new_scratch_path(spark, "export")
    reports = open_tables(spark, source)["expense_reports"]
    month = date_format(truncate_to_month("creation_date"), "yyyy-MM")
    write_delimited(
        reports.withColumn("month", month), output_path, partition_by="month"
    )
    return read_delimited(spark, output_path, REPORT.schema)


def build_claim_facts(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    months: Sequence[date] | None = None,
) -> DataFrame:
    """Publish ``claim_facts``: each report with its claimant, expense, USD amount and exceptions.

    The table is partitioned by month. If ``months`` is set, only those partitions are overwritten.
    """
    store = open_store(spark, source, target)
    reports = store["expense_reports"]
    with store.change() as txn:
        if months is None:
            txn.replace(
                "claim_facts",
                _join_claim_dimensions(reports, store),
                Partitioned("month"),
            )
        else:
            month_starts = [month.replace(day=1) for month in months]
            filtered_reports = reports.where(
                reduce(or_, map(_build_creation_month_filter, month_starts), lit(False))
            )
            facts = _join_claim_dimensions(filtered_reports, store)
            txn.replace_partitions(
                "claim_facts", facts, Partitioned("month"), month_starts
            )
    return store["claim_facts"]


def _build_creation_month_filter(first_day: date) -> Column:
    """Build a ``creation_date`` range filter, as one on the derived month cannot be pushed down."""
    start = timestamp_literal(first_day)
    creation_date = col("creation_date")
    return (creation_date >= start) & (creation_date < start + expr("INTERVAL 1 MONTH"))


def _join_claim_dimensions(reports: DataFrame, tables: Tables) -> DataFrame:
    exceptions = (
        tables["expense_exceptions"]
        .where("expense_id IS NOT NULL")
        .groupBy("expense_id")
        .agg(
            count("*").alias("exceptions"),
            sort_array(collect_set(normalise_text("exception_code"))).alias(
                "exception_codes"
            ),
        )
    )
    # Use a full outer join so that exceptions without a matching expense are still counted.
    expenses = with_amount_usd(tables["expenses"]).join(
        exceptions, "expense_id", "full"
    )
    # Derive columns before the joins to avoid shuffling three timestamp and two name columns.
    claims = to_claims(reports).withColumns(
        {
            "month": truncate_to_month("creation_date"),
            "state": first_matching_label(CLAIM_STATES, otherwise="open"),
        }
    )
    claimants = tables["employees"].withColumn("employee", full_name())
    claims_with_claimant = lookup(claims, claimants, "employee_id", "left")
    return lookup(claims_with_claimant, expenses, "expense_id", "left").select(
        "report_id",
        "month",
        "employee",
        "cost_center",
        "expense_category",
        "amount_usd",
        "reimbursement",
        "state",
        zeroifnull("exceptions").alias("exceptions"),
        coalesce("exception_codes", array()).alias("exception_codes"),
    )
