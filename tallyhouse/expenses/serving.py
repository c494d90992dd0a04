"""Frequently requested reports, served from tables with a query-optimised storage layout.

The first call applies the layout to the target's tables. Writes preserve it, so later calls and
all other jobs on that store reuse it. A table has only one layout, so use one target per job.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, zeroifnull

from tallyhouse.expenses.claims import to_claims, with_amount_usd
from tallyhouse.expenses.publish import CLAIM_STATES
from tallyhouse.expenses.reports import (
    PERIOD_END,
    PERIOD_START,
    TRAVEL_DESK,
    get_reports_created_between,
)
from tallyhouse.functions.clock import truncate_to_day
from tallyhouse.functions.labels import first_matching_label
from tallyhouse.functions.money import total
from tallyhouse.functions.text import full_name
from tallyhouse.plans.arrange import ensure_layouts
from tallyhouse.session import shuffle_tasks
from tallyhouse.sources import Source, open_store
from tallyhouse.sources.layouts import Bucketed, Sorted
from tallyhouse.sources.reads import read_joined, read_period

_CREATION_SORT_KEY = ("creation_date",)


def bucketed_claims(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """List each claim with its purchase, exceptions and claimant, from tables bucketed by expense.

    The three large tables join without a shuffle, and a filter on ``expense_id`` prunes each to
    one bucket. ``buckets`` defaults to the number of shuffle partitions.
    """
    store = open_store(spark, source, target)
    layout = Bucketed("expense_id", buckets or shuffle_tasks(store["expenses"]))
    ensure_layouts(
        store, expenses=layout, expense_reports=layout, expense_exceptions=layout
    )
    exception_counts = store["expense_exceptions"].groupBy("expense_id").count()
    purchases = with_amount_usd(store["expenses"]).join(
        exception_counts, "expense_id", "left"
    )
    claims = to_claims(read_joined(store, "expense_reports", purchases, "expense_id"))
    return claims.join(store["employees"], "employee_id").select(
        "report_id",
        "expense_id",
        "employee_id",
        full_name().alias("employee"),
        "expense_category",
        "amount_usd",
        "reimbursement",
        zeroifnull("count").alias("exceptions"),
    )


def employee_statement(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    employee_id: int = TRAVEL_DESK,
    start: datetime = PERIOD_START,
    end: datetime = PERIOD_END,
    rows_per_group: int = Sorted.rows_per_group,
) -> DataFrame:
    """List one employee's claims in a period with their state, from reports sorted by claimant.

    Only the row groups for this employee and period are read. Bloom filters also enable row group
    skipping for point lookups by report or expense id.
    """
    sort_keys = ("employee_id", *_CREATION_SORT_KEY, "report_id")
    layout = Sorted(
        sort_keys, ("report_id", "expense_id"), _CREATION_SORT_KEY, rows_per_group
    )
    store = ensure_layouts(open_store(spark, source, target), expense_reports=layout)
    claims = to_claims(get_reports_created_between(store, start, end)).where(
        col("employee_id") == employee_id
    )
    state = first_matching_label(CLAIM_STATES, otherwise="open").alias("state")
    return claims.select(
        "report_id", "creation_date", "expense_id", "reimbursement", state
    )


def daily_claims_of_period(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    start: datetime = PERIOD_START,
    end: datetime = PERIOD_END,
    rows_per_group: int = Sorted.rows_per_group,
) -> DataFrame:
    """Compute daily claim counts and totals for a period, from reports sorted by creation date.

    Only the period's row groups are read. A Bloom filter on ``employee_id`` lets a lookup for one
    claimant skip most of those as well.
    """
    layout = Sorted(
        (*_CREATION_SORT_KEY, "report_id"),
        ("employee_id",),
        _CREATION_SORT_KEY,
        rows_per_group,
    )
    store = ensure_layouts(open_store(spark, source, target), expense_reports=layout)
    return (
        to_claims(get_reports_created_between(store, start, end))
        .groupBy(truncate_to_day("creation_date").alias("day"))
        .agg(count("*").alias("reports"), total("reimbursement").alias("claimed"))
    )


def category_statement(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    category: str = "Taxi",
    start: datetime = PERIOD_START,
    end: datetime = PERIOD_END,
    rows_per_group: int = Sorted.rows_per_group,
) -> DataFrame:
    """List one category's purchases for a period in USD, from expenses sorted by category.

    Values that differ only in case or trailing spaces are clustered together, and only their row
    groups for the period are read. A Bloom filter speeds up lookups of rare currencies.
    """
    date_col = "transaction_date"
    text_cols = ("expense_category", "expense_currency")
    sort_keys = ("expense_category", date_col, "expense_id")
    layout = Sorted(
        sort_keys, ("expense_currency",), (date_col,), rows_per_group, text_cols
    )
    store = ensure_layouts(open_store(spark, source, target), expenses=layout)
    purchases = read_period(
        store, "expenses", date_col, start, end, expense_category=category
    )
    return with_amount_usd(purchases).select(
        "expense_id", date_col, *text_cols, "expense_amount", "amount_usd"
    )
