"""Corpus table schemas, and helpers for reading, deduplicating and sampling documents."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    desc,
    lit,
    make_valid_utf8,
    row_number,
    struct,
    to_json,
    xxhash64,
)

from tallyhouse.llm.bloom import BlockedBloomFilter
from tallyhouse.sources.tables import Source

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
    "blocked_urls": "url string",
    "benchmark": "item_id bigint, text string",
    "embeddings": "vec_id bigint, embedding array<double>",
}

NUM_FOLDS = 5


def read_table(spark: SparkSession, tables: Source, name: str) -> DataFrame:
    """Read a table from ``<name>.parquet`` in a directory, or from a mapping of DataFrames."""
    if isinstance(tables, Mapping):
        return tables[name]
    return spark.read.schema(SCHEMAS[name]).parquet(f"{tables}/{name}.parquet")


def deduplicate_by_key(df: DataFrame, key: str = "doc_id") -> DataFrame:
    """Return one row per non-null ``key``, keeping the row whose JSON encoding sorts last.

    Duplicate detection scans only the key column, and only rows with duplicate keys are shuffled.
    """
    df = df.where(col(key).isNotNull())
    duplicate_keys = df.groupBy(key).count().where("count > 1").select(key)
    if not (num_keys := duplicate_keys.count()):
        return df
    candidates, unique_rows = BlockedBloomFilter(duplicate_keys, num_keys).split(
        df, key
    )
    rank = row_number().over(
        Window.partitionBy(f"row.{key}").orderBy(desc(to_json("row")))
    )
    ranked = candidates.select(struct("*").alias("row")).withColumn("place", rank)
    return unique_rows.union(ranked.where("place = 1").select("row.*"))


def sanitise_text(column: str = "text") -> Column:
    """Replace nulls with empty strings and invalid UTF-8 bytes with U+FFFD."""
    return coalesce(make_valid_utf8(column), lit("")).alias(column)


def texts(docs: DataFrame) -> DataFrame:
    """Return a non-null ``doc_id`` and ``text`` for each document, deduplicated by id."""
    return deduplicate_by_key(docs).select(
        col("doc_id").cast("bigint"), sanitise_text()
    )


def assign_fold(key: str = "doc_id") -> Column:
    """Assign each row to one of five deterministic folds, for holdout evaluation."""
    return crc32(col(key).cast("string")) % NUM_FOLDS


def bounded_sample(df: DataFrame, max_rows: int, key: str = "doc_id") -> DataFrame:
    """Deterministically sample up to ``max_rows`` rows, taking those with the lowest key hashes."""
    if (num_rows := df.count()) <= max_rows:
        return df
    scaled_hash = xxhash64(key, lit("sample")) / 2.0**64 + 0.5
    return (
        df.where(scaled_hash < 2 * max_rows / num_rows)
        .orderBy(scaled_hash, key)
        .limit(max_rows)
    )
