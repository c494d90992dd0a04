"""Read incoming files as streams and apply each micro-batch to a store exactly once.

Jobs must not drop late data, so they cannot use watermarks to evict Spark's state. Unbounded
state is therefore kept in stored tables, where joins can split hot keys.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.changes.checked import validated_transaction
from tallyhouse.sources import Draft, Store, Tables
from tallyhouse.sources.folders import scratch_scope
from tallyhouse.sources.tables import SCHEMAS, ParquetFolder


class LandingZone(ParquetFolder):
    """A directory that streams each table's Parquet files from ``<name>/``, recursively."""

    def __init__(self, spark: SparkSession, folder: str, max_files: int | None):
        super().__init__(spark, folder)
        self.options = {"maxFilesPerTrigger": max_files} if max_files else {}

    def __getitem__(self, name: str) -> DataFrame:
        reader = self.spark.readStream.schema(SCHEMAS[name]).options(**self.options)
        return reader.parquet(f"{self.folder}/{name}", recursiveFileLookup=True)


def open_inbox(
    spark: SparkSession, folder: str, max_files: int | None = None
) -> Tables:
    """Open a landing zone's tables as streams, with at most ``max_files`` files per micro-batch.

    A table's directory must exist, even if empty, before a job starts reading it.
    """
    return LandingZone(spark, str(folder), max_files)


def follow(
    stream: DataFrame,
    store: Store,
    name: str,
    process_batch: Callable[[DataFrame, Draft], None],
    interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls ``process_batch(batch, draft)`` and commits the draft.

    The batch id is committed with the tables, so a micro-batch that Spark replays after a restart
    is detected and skipped. The query triggers every ``interval``, such as "1 minute"; without
    an interval it processes all available data and stops.
    """
    batch_id_key = f"stream.{name}"

    def process_batch_once(batch: DataFrame, batch_id: int) -> None:
        if batch_id <= store.marks.get(batch_id_key, -1):
            # Spark still has to execute the micro-batch to rebuild its own state store.
            batch.write.format("noop").mode("append").save()
            return
        with scratch_scope(), validated_transaction(store) as draft:
            process_batch(batch, draft)
            draft.marks[batch_id_key] = batch_id

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream.writeStream.foreachBatch(process_batch_once)
        .outputMode(output_mode)
        .option("checkpointLocation", f"{store.root}/_streams/{name}")
        .trigger(**trigger)
        .start()
    )
