"""Process the raw feed of new expenses and corrections, which may contain duplicates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from tallyhouse.changes.ledger import append_new_rows, get_existing_rows
from tallyhouse.model.expense import EXPENSE
from tallyhouse.operators.conform import convert_literals
from tallyhouse.sources import Draft, Source, Tables, open_tables
from tallyhouse.sources.layouts import IdRanges

VALUE_COLUMNS = [field.name for field in EXPENSE.value_fields]

# Holds invalid records with their raw values and rejection reason.
QUARANTINE_TABLE = "feed_quarantine"
# Tracks the feed record last applied to each corrected expense.
VERSIONS_TABLE = "expense_versions"
VERSION_COLUMNS = ("expense_id", "sent_at", "feed_id")

_EXPENSE_ID_PARTITIONING = IdRanges("expense_id")


def convert_records(feed: DataFrame) -> DataFrame:
    """Cast feed values to their types. Invalid records get a ``reason`` and raw ``literals``."""
    reason_expr = "array_join(transform(faults, fault -> fault.column_name || ' ' || fault.rule), ', ')"
    with_literals = feed.withColumn("literals", struct(*VALUE_COLUMNS))
    return convert_literals(with_literals, EXPENSE.value_fields).selectExpr(
        "feed_id",
        "batch_id",
        "sent_at",
        *EXPENSE.columns,
        f"IF(size(faults) > 0, {reason_expr}, NULL) AS reason",
        "IF(size(faults) > 0, literals, NULL) AS literals",
    )


def convert_expense_feed(spark: SparkSession, source: Source) -> DataFrame:
    """Deduplicate feed records, cast their values, and list each record's invalid columns."""
    records = (
        open_tables(spark, source)["expense_feed"]
        .select("feed_id", *VALUE_COLUMNS)
        .distinct()
    )
    return convert_literals(records, EXPENSE.value_fields).selectExpr(
        "feed_id", *VALUE_COLUMNS, "faults.column_name AS faulty_columns"
    )


def valid(records: DataFrame) -> DataFrame:
    return records.where("reason IS NULL").drop("reason", "literals")


def quarantine_invalid(draft: Draft, records: DataFrame) -> None:
    invalid_records = records.where("reason IS NOT NULL").select(
        "feed_id", "batch_id", "sent_at", "expense_id", "literals.*", "reason"
    )
    append_new_rows(draft, QUARANTINE_TABLE, invalid_records, ["feed_id"])


def get_latest_corrections(records: DataFrame, tables: Tables) -> DataFrame:
    """Return each expense's latest valid correction, if it is newer than the applied version.

    Versions are ordered by ``sent_at``, then ``feed_id``, so stale and duplicate records are ignored.
    """
    latest_corrections = (
        valid(records)
        .where("expense_id IS NOT NULL")
        .groupBy("expense_id")
        .agg(F.max(struct("sent_at", "feed_id", *VALUE_COLUMNS)).alias("latest"))
        .select("expense_id", "latest.*")
    )
    if VERSIONS_TABLE not in tables:
        return latest_corrections
    corrected_ids = records.select("expense_id").distinct()
    applied_versions = get_existing_rows(
        tables, VERSIONS_TABLE, corrected_ids, ["expense_id"]
    ).selectExpr("expense_id", "struct(sent_at, feed_id) AS applied")
    return (
        latest_corrections.join(applied_versions, "expense_id", "left")
        .where("applied IS NULL OR applied < struct(sent_at, feed_id)")
        .drop("applied")
    )


def upsert_corrections(draft: Draft, corrections: DataFrame) -> None:
    """Upsert the latest expense corrections, rewriting only the affected ID range partitions."""
    draft.upsert(
        "expenses",
        corrections.select(EXPENSE.columns),
        ["expense_id"],
        _EXPENSE_ID_PARTITIONING,
    )
    record_versions(draft, corrections)


def record_versions(draft: Draft, corrections: DataFrame) -> None:
    draft.upsert(
        VERSIONS_TABLE,
        corrections.select(*VERSION_COLUMNS),
        ["expense_id"],
        _EXPENSE_ID_PARTITIONING,
    )


def get_expenses_with_versions(tables: Tables) -> DataFrame:
    """Return expenses with the ``sent_at`` and ``feed_id`` of each row's latest correction."""
    return tables["expenses"].join(tables[VERSIONS_TABLE], "expense_id", "left")
