"""Streaming ingestion and upserts of raw expense records."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.changes import feed
from tallyhouse.changes.ledger import prune_to_range, filter_new_rows
from tallyhouse.sources import Draft, Store, Tables
from tallyhouse.sources.folders import materialize
from tallyhouse.streaming.increments import follow

TYPED_RECORDS_TABLE = "feed_records"


def ingest_expense_feed(
    streams: Tables, store: Store, interval: str | None = None
) -> StreamingQuery:
    """Deduplicate and parse the feed into ``feed_records``, quarantining invalid records."""

    def process_batch(batch: DataFrame, draft: Draft) -> None:
        records = materialize(feed.convert_records(batch.distinct()))
        feed.quarantine_invalid(draft, records)
        valid_records = feed.valid(records).drop("batch_id")
        pruned_tables = prune_to_range(
            store, TYPED_RECORDS_TABLE, valid_records, "feed_id"
        )
        draft.append(
            TYPED_RECORDS_TABLE,
            filter_new_rows(
                valid_records, pruned_tables, TYPED_RECORDS_TABLE, ["feed_id"]
            ),
        )

    return follow(
        streams["expense_feed"], store, "ingest_expense_feed", process_batch, interval
    )


def upsert_expenses(
    streams: Tables, store: Store, interval: str | None = None
) -> StreamingQuery:
    """Upsert corrections into ``expenses``, handling late and duplicate records."""

    def process_batch(batch: DataFrame, draft: Draft) -> None:
        records = materialize(feed.convert_records(batch.distinct()))
        feed.upsert_corrections(
            draft, materialize(feed.get_latest_corrections(records, store))
        )

    corrections = streams["expense_feed"].where("expense_id IS NOT NULL")
    return follow(corrections, store, "upsert_expenses", process_batch, interval)


def corrected_expenses(store: Store) -> DataFrame:
    """Return the current expenses, with ``corrected_at`` set on those that were corrected."""
    versioned = feed.get_expenses_with_versions(store)
    return versioned.withColumnRenamed("sent_at", "corrected_at").drop("feed_id")
