"""Counts and sums per category, maintained incrementally from corrections."""

from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, unix_date

from tallyhouse.changes.checked import validated_transaction
from tallyhouse.changes.feed import (
    convert_records,
    upsert_corrections,
    get_latest_corrections,
)
from tallyhouse.changes.ledger import get_existing_rows
from tallyhouse.expenses.claims import with_normalised_category_and_currency
from tallyhouse.functions.clock import truncate_to_day
from tallyhouse.functions.money import total
from tallyhouse.operators.joins import union_all
from tallyhouse.session import repartition_if_needed
from tallyhouse.sources import Source, Store, Tables, open_store
from tallyhouse.sources.folders import materialize, scratch_scope

TOTALS_TABLE = "category_totals"

# Metadata key for the fingerprint of the expenses snapshot that the totals reflect.
_EXPENSES_FINGERPRINT_KEY = "category_totals.expenses"


def _build_deltas(expenses: DataFrame, sign: int) -> DataFrame:
    return with_normalised_category_and_currency(expenses).selectExpr(
        "category",
        "currency",
        f"{sign} AS expenses",
        f"{sign} * expense_amount AS amount",
    )


def _aggregate_deltas(*deltas: DataFrame) -> DataFrame:
    return (
        union_all(deltas)
        .groupBy("category", "currency")
        .agg(F.sum("expenses").alias("expenses"), total("amount").alias("amount"))
        .where("expenses > 0")
    )


def _get_expenses_fingerprint(tables: Tables) -> str:
    """Hash the expense file paths, which identify a snapshot as every change writes new files."""
    return sha256(str(sorted(tables["expenses"].inputFiles())).encode()).hexdigest()


def build_totals(store: Store) -> None:
    """Recompute the totals from the full expenses table."""
    with store.change() as draft:
        draft.replace(
            TOTALS_TABLE, _aggregate_deltas(_build_deltas(store["expenses"], 1))
        )
        draft.marks[_EXPENSES_FINGERPRINT_KEY] = _get_expenses_fingerprint(store)


def _rebuild_totals_if_stale(store: Store) -> None:
    if store.marks.get(_EXPENSES_FINGERPRINT_KEY) != _get_expenses_fingerprint(store):
        build_totals(store)


def apply_corrections_incrementally(store: Store, records: DataFrame) -> None:
    """Upsert converted records into the expenses, and adjust the totals by the difference.

    Records that were already applied, or are older than an applied record, are ignored.
    """
    _rebuild_totals_if_stale(store)
    corrections = materialize(get_latest_corrections(records, store))
    previous_rows = get_existing_rows(store, "expenses", corrections, ["expense_id"])
    with validated_transaction(store) as draft:
        draft.replace(
            TOTALS_TABLE,
            _aggregate_deltas(
                store[TOTALS_TABLE],
                _build_deltas(corrections, 1),
                _build_deltas(previous_rows, -1),
            ),
        )
        upsert_corrections(draft, corrections)
        draft.marks[_EXPENSES_FINGERPRINT_KEY] = _get_expenses_fingerprint(draft)


@scratch_scope()
def refresh_category_totals(
    spark: SparkSession, source: Source, target: str | None = None, instalments: int = 3
) -> DataFrame:
    """Incrementally refresh the stored category totals with corrections from the feed.

    The backlog is processed oldest first in up to ``instalments`` batches that each span the same
    number of days. Batches are committed separately, so an interruption loses at most one. The
    totals are fully recomputed only if another job has changed the expenses since the last refresh.
    """
    store = open_store(spark, source, target)
    _rebuild_totals_if_stale(store)
    feed = store["expense_feed"].where("expense_id IS NOT NULL")
    epoch_day = unix_date(truncate_to_day("sent_at"))
    records = materialize(
        convert_records(repartition_if_needed(feed)).withColumn("day", epoch_day)
    )
    first_day, last_day = records.agg(F.min("day"), F.max("day")).first()
    if first_day is not None:
        days_per_batch = (last_day - first_day) // instalments + 1
        for start in range(first_day, last_day + 1, days_per_batch):
            apply_corrections_incrementally(
                store,
                records.where(col("day").between(start, start + days_per_batch - 1)),
            )
    return store[TOTALS_TABLE]
