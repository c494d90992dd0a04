"""The audit trail of expense corrections."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, struct

from tallyhouse.changes.feed import (
    VALUE_COLUMNS,
    convert_records,
    quarantine_invalid,
    valid,
)
from tallyhouse.functions.labels import all_matching_labels
from tallyhouse.functions.money import convert_to_usd
from tallyhouse.operators.joins import lookup, union_all
from tallyhouse.operators.ordering import lag_non_null, scan_groups
from tallyhouse.sources import Source, open_store, open_tables
from tallyhouse.sources.folders import materialize, scratch_scope

CHANGE_LOG_TABLE = "expense_change_log"


@scratch_scope()
def expense_change_log(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Log each valid correction's changed columns, USD amounts and whether it followed payment.

    Corrections are replayed per expense in ``sent_at`` order, starting from the source row,
    regardless of what has been merged into the target. No-op corrections are skipped, using exact
    string comparison. The first correction for an unknown expense is logged as an insert.

    Writes ``expense_change_log``, which also holds the full row ``before`` and ``after`` each
    change, and quarantines invalid corrections.
    """
    tables = open_tables(spark, source)
    store = open_store(spark, source, target)
    feed = tables["expense_feed"].where("expense_id IS NOT NULL")
    records = materialize(convert_records(feed.distinct()))
    first_payments = (
        tables["expense_reports"]
        .where("paid_date IS NOT NULL")
        .groupBy("expense_id")
        .agg(F.min("paid_date").alias("first_paid"))
    )
    changes = _detect_changes(tables["expenses"], valid(records))
    change_log = lookup(changes, first_payments, "expense_id", "left").select(
        "feed_id",
        "expense_id",
        "sent_at",
        expr("IF(before IS NULL, 'insert', 'update') AS kind"),
        "changed_columns",
        convert_to_usd("before.expense_amount", "before.expense_currency").alias(
            "old_usd"
        ),
        convert_to_usd("after.expense_amount", "after.expense_currency").alias(
            "new_usd"
        ),
        expr("(first_paid <= sent_at) IS TRUE AS already_paid"),
        "before",
        "after",
    )
    with store.change() as draft:
        draft.replace(CHANGE_LOG_TABLE, change_log)
        quarantine_invalid(draft, records)
    return store[CHANGE_LOG_TABLE].drop("before", "after")


def _detect_changes(expenses: DataFrame, corrections: DataFrame) -> DataFrame:
    """Return corrections that differ from the previous version, with ``changed_columns``."""
    corrected_ids = corrections.select("expense_id").distinct()
    original_rows = expenses.join(corrected_ids, "expense_id", "left_semi")
    # Stored rows have a null sent_at, so they sort before their corrections.
    versions = union_all([corrections, original_rows]).select(
        "expense_id",
        "sent_at",
        "feed_id",
        struct("expense_id", *VALUE_COLUMNS).alias("after"),
    )
    change_predicates = {
        name: f"before IS NULL OR NOT before.{name} <=> after.{name}"
        for name in VALUE_COLUMNS
    }
    return (
        scan_groups(
            versions,
            ["expense_id"],
            ["sent_at", "feed_id"],
            before=lag_non_null("after"),
        )
        .withColumn("changed_columns", all_matching_labels(change_predicates))
        .where("feed_id IS NOT NULL AND size(changed_columns) > 0")
    )
