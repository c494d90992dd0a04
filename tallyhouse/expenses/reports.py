"""The five standard expense reports. All include inactive employees and soft-deleted expenses."""

from collections.abc import Mapping
from datetime import datetime
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, expr, lit

from tallyhouse.expenses.claims import get_approved_claims, to_claims, get_cost_centers
from tallyhouse.functions.money import USD_RATES, convert_to_usd, total
from tallyhouse.functions.text import normalise_text, full_name
from tallyhouse.operators.joins import lookup
from tallyhouse.sources import Source, Tables, open_tables
from tallyhouse.sources.reads import read_joined, read_period

# Default parameters: the reporting period and the employee id of the central travel desk.
PERIOD_START = datetime(2023, 4, 1)
PERIOD_END = datetime(2024, 9, 30)
TRAVEL_DESK = 7


def get_reports_created_between(
    tables: Tables, start: datetime | None, end: datetime | None
) -> DataFrame:
    """Return reports created in an inclusive range. Null or reversed bounds match no rows."""
    return read_period(tables, "expense_reports", "creation_date", start, end)


def spend_by_cost_center(
    spark: SparkSession,
    source: Source,
    start: datetime = PERIOD_START,
    end: datetime = PERIOD_END,
) -> DataFrame:
    """Sum the approved reimbursements of each cost center over a range of creation dates.

    Reimbursements are summed as stored, without currency conversion. Reports are pre-aggregated
    by employee before the join to avoid skew from high-volume claimants.
    """
    if start is None or end is None:
        raise ValueError("Both a start and an end are required")
    tables = open_tables(spark, source)
    return (
        get_approved_claims(get_reports_created_between(tables, start, end))
        .groupBy("employee_id")
        .agg(F.sum("reimbursement").alias("spent"))
        .join(get_cost_centers(tables), "employee_id")
        .groupBy("cost_center")
        .agg(total("spent").alias("spent"))
    )


def expenses_in_usd(
    spark: SparkSession, source: Source, rates: Mapping[str, Decimal] = USD_RATES
) -> DataFrame:
    """Convert every expense amount to USD, keeping its original currency code."""
    return open_tables(spark, source)["expenses"].select(
        "expense_category",
        "expense_id",
        "expense_currency",
        convert_to_usd(rates=rates).alias("expense_amount"),
    )


def rejected_expenses(spark: SparkSession, source: Source) -> DataFrame:
    """List claimed expenses with no approval date, including pending ones, and their claimants."""
    tables = open_tables(spark, source)
    claims = read_joined(tables, "expense_reports", tables["expenses"], "expense_id")
    return lookup(
        claims.where("approve_date IS NULL"), tables["employees"], "employee_id"
    ).select(
        "expense_category",
        "expense_amount",
        "report_name",
        "report_purpose",
        full_name().alias("employee"),
    )


def frequent_expense_types(
    spark: SparkSession, source: Source, min_count: int = 2
) -> DataFrame:
    """List categories with at least ``min_count`` expenses, using the spelling that sorts first.

    Raw values are pre-aggregated, so normalisation runs per distinct value rather than per row.
    """
    return (
        open_tables(spark, source)["expenses"]
        .groupBy("expense_category")
        .agg(count("expense_category").alias("uses"))
        .groupBy(normalise_text("expense_category"))
        .agg(
            expr("min(rtrim(expense_category)) AS expense_type"),
            F.sum("uses").alias("total"),
        )
        .where(col("total") >= min_count)
        .select("expense_type", "total")
    )


def employee_reimbursements(
    spark: SparkSession,
    source: Source,
    employee_id: int | None = TRAVEL_DESK,
    start: datetime | None = PERIOD_START,
    end: datetime | None = PERIOD_END,
) -> DataFrame:
    """List one employee's reports over a range of creation dates, approved or not.

    Returns no rows for a null parameter or an unknown employee. The single employee row is
    broadcast to avoid shuffling the reports.
    """
    tables = open_tables(spark, source)
    employee = tables["employees"].where(col("employee_id") == lit(employee_id))
    return (
        to_claims(get_reports_created_between(tables, start, end))
        .join(broadcast(employee), "employee_id", "left_semi")
        .select("employee_id", "report_purpose", "reimbursement")
    )
