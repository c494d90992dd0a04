"""Running totals of reports and expenses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, rtrim
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.expenses.claims import get_approved_claims, get_cost_centers
from tallyhouse.functions.clock import truncate_to_day
from tallyhouse.functions.money import total
from tallyhouse.functions.text import normalise_text
from tallyhouse.operators.joins import lookup
from tallyhouse.sources import Draft, Store, Tables
from tallyhouse.sources.folders import materialize
from tallyhouse.streaming.increments import follow

DAILY_SPEND_TABLE = "daily_spend"
FREQUENT_CATEGORIES_TABLE = "frequent_categories"


def total_daily_spend(
    streams: Tables, store: Store, interval: str | None = None
) -> StreamingQuery:
    """Maintain ``daily_spend`` per cost center. Late reports count toward their creation date."""

    def process_batch(batch: DataFrame, draft: Draft) -> None:
        entries = lookup(batch, get_cost_centers(store), "employee_id").drop(
            "employee_id"
        )
        if DAILY_SPEND_TABLE in store:
            entries = entries.unionByName(store[DAILY_SPEND_TABLE])
        totals = entries.groupBy("cost_center", "day").agg(
            F.sum("reports").alias("reports"), total("spent").alias("spent")
        )
        draft.replace(DAILY_SPEND_TABLE, totals)

    spend = get_approved_claims(streams["expense_reports"]).select(
        "employee_id",
        truncate_to_day("creation_date").alias("day"),
        lit(1).alias("reports"),
        col("reimbursement").alias("spent"),
    )
    return follow(spend, store, "total_daily_spend", process_batch, interval)


def count_expense_types(
    streams: Tables, store: Store, interval: str | None = None, min_count: int = 2
) -> StreamingQuery:
    """Maintain ``frequent_categories``: the categories with at least ``min_count`` expenses.

    The counts live in Spark's state store, one small row per category, and only the
    categories that changed are written.
    """

    def process_batch(updated_counts: DataFrame, draft: Draft) -> None:
        draft.upsert(
            FREQUENT_CATEGORIES_TABLE, materialize(updated_counts), ["category"]
        )

    counts = (
        streams["expenses"]
        .groupBy(normalise_text("expense_category").alias("category"))
        .agg(
            F.min(rtrim("expense_category")).alias("expense_type"),
            count("*").alias("total"),
            F.max("transaction_date").alias("last_transaction"),
        )
        .where(col("total") >= min_count)
    )
    return follow(
        counts,
        store,
        "count_expense_types",
        process_batch,
        interval,
        output_mode="update",
    )
