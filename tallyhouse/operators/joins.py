"""Join and union helpers that tolerate skewed keys."""

from collections.abc import Iterable, Sequence
from functools import reduce
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from tallyhouse.session import shuffle_tasks

ROWS_PER_SALT_BUCKET = 1000

# A key with fewer than MIN_HOT_ROWS rows is never worth salting, and a key outside the 1,000 most
# frequent accounts for less than 0.1% of the rows.
MIN_HOT_ROWS = 100
MAX_HOT_KEYS = 1000

_MAX_INT = 2**31 - 1


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def lookup(
    rows: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    nulls_match: bool = False,
) -> DataFrame:
    """Join ``rows``, which may have hot keys, to ``lookup_df``, which must not.

    This is a plain equi-join, so filters on the join key are pushed down to both sides. Spark
    broadcasts the lookup table if it is small enough. Otherwise, adaptive query execution (AQE)
    splits a hot key's rows across tasks, which requires the lookup table to be shuffled for this
    join. A no-op ``coalesce`` forces that shuffle, even after an aggregation on the same key.
    """
    key_aliases = {
        key: f"_entry_{key}" for key in ([on] if isinstance(on, str) else on)
    }
    conditions = [
        f"{key} {'<=>' if nulls_match else '='} {alias}"
        for key, alias in key_aliases.items()
    ]
    lookup_df = lookup_df.withColumnsRenamed(key_aliases).coalesce(_MAX_INT)
    return rows.join(lookup_df, expr(" AND ".join(conditions)), how).drop(
        *key_aliases.values()
    )


def hot_key_condition(
    rows: DataFrame, keys: Sequence[str], num_tasks: int
) -> str | None:
    """Build a SQL predicate for keys with over a quarter of the average rows per task, if any."""
    return _key_hash_in_sql(keys, _salt_buckets_per_key(rows, keys, num_tasks))


def _key_hash_sql(keys: Sequence[str]) -> str:
    return f"xxhash64({', '.join(f'string({key})' for key in keys)})"


def _key_hash_in_sql(keys: Sequence[str], key_hashes: Iterable[int]) -> str | None:
    hash_literals = ", ".join(f"{key_hash}L" for key_hash in key_hashes)
    return f"{_key_hash_sql(keys)} IN ({hash_literals})" if hash_literals else None


def _salt_buckets_per_key(
    rows: DataFrame, keys: Sequence[str], num_tasks: int
) -> dict[int, int]:
    """Map each hot key's hash to the salt bucket count that removes its skew, largest key first."""
    top_keys = (
        rows.groupBy(expr(_key_hash_sql(keys)).alias("digest"))
        .count()
        .where(col("count") >= MIN_HOT_ROWS)
        .orderBy(desc("count"), "digest")
        .take(MAX_HOT_KEYS)
    )
    threshold = rows.count() / num_tasks / 4 if top_keys else 0
    return {
        key_hash: min(ceil(count / threshold), num_tasks)
        for key_hash, count in top_keys
        if count >= threshold
    }


class HotKeys:
    """Detects the keys that would overload a task and salts them in joins of ``rows``.

    A key is hot when it has over a quarter of the average rows per task. It gets salt buckets in
    proportion to its row count, so all hot keys together use at most eight buckets per task. Unlike
    AQE, salting works at any data size, with any cluster configuration and when a single map task
    wrote the key. Detection scans the key columns, so ``rows`` should be cheap to read again.
    """

    def __init__(self, rows: DataFrame, on: str | Sequence[str], id_column: str):
        self._rows = rows
        self._keys = [on] if isinstance(on, str) else list(on)
        bucket_counts = _salt_buckets_per_key(rows, self._keys, shuffle_tasks(rows))
        is_hot = _key_hash_in_sql(self._keys, bucket_counts) or "false"
        map_entries = ", ".join(
            f"{key_hash}L, {count}" for key_hash, count in bucket_counts.items()
        )
        num_buckets_sql = (
            f"map({map_entries})[{_key_hash_sql(self._keys)}]" if bucket_counts else "1"
        )
        self._lane = expr(
            f"IF({is_hot}, pmod(hash({id_column}), {num_buckets_sql}), 0)"
        )
        self._every_lane = expr(
            f"explode(sequence(0, IF({is_hot}, {num_buckets_sql} - 1, 0)))"
        )

    def lookup(
        self, lookup_df: DataFrame, how: str = "inner", rows: DataFrame | None = None
    ) -> DataFrame:
        """Join to ``lookup_df``, replicating its few rows per hot key to that key's salt buckets.

        Pass ``rows`` to join another DataFrame with similar keys instead, such as a join result.
        """
        salted_df = (self._rows if rows is None else rows).withColumn(
            "_lane", self._lane
        )
        return salted_df.join(
            self._copied(lookup_df), [*self._keys, "_lane"], how
        ).drop("_lane")

    def _copied(self, lookup_df: DataFrame) -> DataFrame:
        return lookup_df.withColumn("_lane", self._every_lane)


def salted_join(
    left_df: DataFrame,
    right_df: DataFrame,
    on: Sequence[str],
    right_id_column: str,
    rows_per_lane: int = ROWS_PER_SALT_BUCKET,
) -> DataFrame:
    """Inner join two DataFrames whose join keys may be skewed on both sides.

    Such a key can have a small input but a huge join output, so AQE would not detect the skew. A
    hot key's right rows are salted by ``right_id_column`` into buckets of about ``rows_per_lane``
    rows, and only the left rows with that key are replicated to each of its buckets.

    A sort-merge join is always used, so each task holds only its own partition and can spill it.
    Spark estimates the size of exploded rows from their compressed source files, and without the
    hint would broadcast a side that takes a hundred times that size in memory.
    """
    hot_keys_df = (
        right_df.groupBy(*on)
        .agg(expr(f"ceil(count(*) / {rows_per_lane}) AS _lanes"))
        .where("_lanes > 1")
    )
    if hot_keys_df.isEmpty():
        return left_df.join(right_df.hint("merge"), list(on))

    num_buckets = coalesce("_lanes", lit(1))
    join_keys = [*on, "_lane"]

    def salt_and_repartition(df: DataFrame, salt: Column) -> DataFrame:
        df = (
            lookup(df, hot_keys_df, on, "left").withColumn("_lane", salt).drop("_lanes")
        )
        return df.repartition(shuffle_tasks(df), *join_keys)

    replicated_left_df = salt_and_repartition(
        left_df, explode(sequence(lit(0), num_buckets - 1))
    )
    salted_right_df = salt_and_repartition(
        right_df, pmod(xxhash64(right_id_column), num_buckets)
    )
    return replicated_left_df.join(salted_right_df.hint("merge"), join_keys).drop(
        "_lane"
    )
