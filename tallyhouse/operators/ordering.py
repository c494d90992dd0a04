"""Window functions for groups that are too large for one task.

A standard window sends a whole group to one task. This module detects hot groups by sampling and
splits each into blocks by sort order. The window runs separately on each block, and the small
state that crosses block boundaries (a count, a sum or one adjacent value) is propagated separately.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    expr,
    from_json,
    isnotnull,
    last,
    lead,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    row_number,
    sort_array,
    spark_partition_id,
    struct,
    to_json,
    try_element_at,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import ArrayType

from tallyhouse.operators.joins import lookup
from tallyhouse.session import shuffle_tasks
from tallyhouse.sources.folders import materialize

# A group is split when it exceeds both half the average rows per task and this minimum.
MIN_BLOCK_ROWS = 20_000

_SAMPLES_PER_BLOCK = 20
_BLOCK_COLUMN = "_block"
_MICROSECOND_TIMESTAMP_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}


@dataclass(frozen=True)
class Scan:
    """A window function decomposed into within-block and cross-block steps.

    ``summary`` aggregates a group's rows in one block, given their sort key. ``carry`` combines the
    group's block summaries into the state that each block needs from the others. ``result``
    computes a row's value from its block's window and that carry, which is null if there is none.
    """

    summary: Callable[[Column], Column]
    carry: Callable[[Column, WindowSpec], Column]
    result: Callable[[WindowSpec, Column], Column]


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _cumulative_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def position() -> Scan:
    """Compute the 1-based row number within the group."""
    return Scan(
        summary=lambda order: count("*"),
        carry=lambda summary, carry_window: F.sum(summary).over(
            _preceding_frame(carry_window)
        ),
        result=lambda rows, carry: row_number().over(rows)
        + zeroifnull(carry).cast("bigint"),
    )


def running_sum(value: Column | str) -> Scan:
    """Compute the cumulative sum, including the current row. ``value`` must not be null."""
    return Scan(
        summary=lambda order: F.sum(value),
        carry=lambda summary, carry_window: F.sum(summary).over(
            _preceding_frame(carry_window)
        ),
        result=lambda rows, carry: F.sum(value).over(_cumulative_frame(rows))
        + zeroifnull(carry),
    )


def group_sum(value: Column | str) -> Scan:
    """Compute the sum of ``value`` over the whole group."""
    return Scan(
        summary=lambda order: F.sum(value),
        carry=lambda summary, carry_window: F.sum(summary).over(
            _unbounded_frame(carry_window)
        ),
        result=lambda rows, carry: coalesce(
            carry, F.sum(value).over(_unbounded_frame(rows))
        ),
    )


def lag_non_null(value: Column | str) -> Scan:
    """Get the last non-null ``value`` among the group's preceding rows."""
    return Scan(
        summary=lambda order: max_by(value, when(isnotnull(value), order)),
        carry=lambda summary, carry_window: last(summary, True).over(
            _preceding_frame(carry_window)
        ),
        result=lambda rows, carry: coalesce(
            last(value, True).over(_preceding_frame(rows)), carry
        ),
    )


def lead_value(value: Column | str) -> Scan:
    """Get the value from the group's next row. ``value`` must not be null."""
    return Scan(
        summary=lambda order: min_by(value, order),
        carry=lambda summary, carry_window: lead(summary).over(carry_window),
        result=lambda rows, carry: coalesce(lead(value).over(rows), carry),
    )


def scan_groups(
    rows: DataFrame, group: Sequence[str], order: Sequence[str], **scans: Scan
) -> DataFrame:
    """Add one column per scan, partitioned by ``group`` and sorted ascending by ``order``.

    The sort key must be unique within a group. Rows are shuffled once, with or without hot groups.
    """
    rows = materialize(rows)
    split_points = _sample_split_points(rows, group, order)
    if not split_points:
        window = Window.partitionBy(*group).orderBy(*order)
        results = {name: scan.result(window, lit(None)) for name, scan in scans.items()}
        return rows.withColumns(results)

    hot_hashes = ", ".join(
        f"{group_hash}L" for group_hash in {point.group_hash for point in split_points}
    )
    is_hot = expr(f"xxhash64({', '.join(group)}) IN ({hot_hashes})")
    blocks_df = _with_blocks(
        rows, is_hot, [*group, *order], [point.key for point in split_points]
    )
    carry_window = Window.partitionBy(*group).orderBy(_BLOCK_COLUMN)
    # Safe to broadcast: one row per block of a hot group is a few per task at any input size.
    carries_df = broadcast(
        blocks_df.where(is_hot)
        .groupBy(_BLOCK_COLUMN, *group)
        .agg(
            *[scan.summary(struct(*order)).alias(name) for name, scan in scans.items()]
        )
        .withColumns(
            {name: scan.carry(col(name), carry_window) for name, scan in scans.items()}
        )
    )
    window = Window.partitionBy(_BLOCK_COLUMN, *group).orderBy(*order)
    return (
        lookup(blocks_df, carries_df, [_BLOCK_COLUMN, *group], "left", nulls_match=True)
        .withColumns(
            {name: scan.result(window, col(name)) for name, scan in scans.items()}
        )
        .drop(_BLOCK_COLUMN)
    )


def _sample_split_points(
    rows: DataFrame, group: Sequence[str], order: Sequence[str]
) -> list[Row]:
    """Sample split points for the hot groups: at most about two per task, each ``key`` as JSON."""
    row_count = rows.count()
    rows_per_block = max(row_count / (2 * shuffle_tasks(rows)), MIN_BLOCK_ROWS)
    if row_count <= rows_per_block:
        return []
    return (
        rows.sample(min(_SAMPLES_PER_BLOCK / rows_per_block, 1.0), seed=0)
        .withColumn(
            "_place", row_number().over(Window.partitionBy(*group).orderBy(*order))
        )
        .where(col("_place") % _SAMPLES_PER_BLOCK == 0)
        .select(
            xxhash64(*group).alias("group_hash"),
            to_json(struct(*group, *order), _MICROSECOND_TIMESTAMP_OPTIONS).alias(
                "key"
            ),
        )
        .collect()
    )


def _with_blocks(
    rows: DataFrame, is_hot: Column, key: Sequence[str], cuts: list[str]
) -> DataFrame:
    """Add a block index: the number of split points at or before a hot row's key, otherwise null.

    The split points (``cuts``) are literals in the query plan, so a retried task assigns every row
    to the same block. The index is found by binary search, with one projection per step.
    """
    key_array_type = ArrayType(rows.select(*key).schema)
    split_points = sort_array(
        from_json(
            lit(f"[{', '.join(cuts)}]"), key_array_type, _MICROSECOND_TIMESTAMP_OPTIONS
        )
    )
    rows = rows.withColumn(_BLOCK_COLUMN, when(is_hot, 0))
    for power in reversed(range(len(cuts).bit_length())):
        candidate = col(_BLOCK_COLUMN) + 2**power
        is_at_or_after = try_element_at(split_points, candidate) <= struct(*key)
        rows = rows.withColumn(
            _BLOCK_COLUMN, when(is_at_or_after, candidate).otherwise(col(_BLOCK_COLUMN))
        )
    # A generator expression truncates the column's lineage. Tracing a join key back through every
    # search step would take the optimizer exponential time.
    return rows.withColumn(_BLOCK_COLUMN, explode(array(_BLOCK_COLUMN)))


def number_rows(
    rows: DataFrame, id_column: str, order: Sequence[str], start: int = 1, step: int = 1
) -> DataFrame:
    """Prepend a column of sequential IDs assigned by ``order``, which must have no ties.

    The IDs are gapless and independent of the input partitioning. One range shuffle sorts the
    rows; only per-partition statistics are collected, to compute each partition's ID offset.
    """
    sorted_df = materialize(
        rows.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumns(
            {
                _BLOCK_COLUMN: spark_partition_id(),
                "_serial": monotonically_increasing_id(),
            }
        )
    )
    partition_stats = sorted(
        sorted_df.groupBy(_BLOCK_COLUMN).agg(F.min("_serial"), count("*")).collect()
    )
    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 1)
    preceding_count = 0
    for partition_id, first_serial, row_count in partition_stats:
        offsets[partition_id] = preceding_count - first_serial
        preceding_count += row_count
    offset = expr(
        f"array({', '.join(f'{offset}L' for offset in offsets)})[{_BLOCK_COLUMN}]"
    )
    row_id = (col("_serial") + offset) * step + start
    return sorted_df.select(row_id.alias(id_column), *rows.columns)
