"""Layout-aware reads that return the same rows regardless of a table's physical layout."""

from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, lit

from tallyhouse.functions.clock import timestamp_literal
from tallyhouse.functions.text import normalise_for_comparison, normalise_text
from tallyhouse.operators.joins import lookup, union_all
from tallyhouse.sources.layouts import IdRanges, Layout, day_column, folded_column
from tallyhouse.sources.store import Draft, Store
from tallyhouse.sources.tables import Tables


def _scan_parts(tables: Tables, name: str) -> tuple[list[DataFrame], Layout]:
    """Return a scan of each table part, including hidden columns, and the table's layout."""
    if not isinstance(tables, Store | Draft):
        return [tables[name]], Layout()
    stored_name = tables.stored_name(name)
    if isinstance(tables, Draft):
        store = tables.store
        files = tables.files_of(stored_name)
    else:
        store = tables
        files = tables.files.get(stored_name)
    return (
        (store.scans(stored_name, files), files.layout)
        if files
        else ([tables[name]], Layout())
    )


def _scan_equal(
    tables: Tables, name: str, filters: dict[str, Any]
) -> tuple[DataFrame, Layout]:
    scans, layout = _scan_parts(tables, name)
    df = union_all(scans)
    for column, value in filters.items():
        literal = (
            timestamp_literal(value) if isinstance(value, datetime) else lit(value)
        )
        literal = (
            normalise_text(literal) if dict(df.dtypes)[column] == "string" else literal
        )
        hidden_col = folded_column(column)
        filter_col = (
            col(hidden_col)
            if hidden_col in layout.hidden
            else normalise_for_comparison(df, column)
        )
        df = df.where(filter_col == literal)
    return df, layout


def read_equal(tables: Tables, name: str, /, **filters: Any) -> DataFrame:
    """Read the rows that match all equality ``filters``, ignoring case and trailing spaces.

    Nulls never match. If the table is sorted by a filter column or has a Bloom filter on it, row
    groups that do not contain the value are skipped.
    """
    df, layout = _scan_equal(tables, name, filters)
    return df.drop(*layout.hidden)


def read_period(
    tables: Tables,
    name: str,
    timestamp_col: str,
    start: datetime | None,
    end: datetime | None,
    **filters: Any,
) -> DataFrame:
    """Read the rows whose ``timestamp_col`` is between ``start`` and ``end``, inclusive.

    Null or reversed bounds match no rows. If the table has a hidden date column for the timestamp,
    row groups outside the period are skipped. ``filters`` are applied as in ``read_equal``.
    """
    df, layout = _scan_equal(tables, name, filters)
    bounds = timestamp_literal(start), timestamp_literal(end)
    df = df.where(col(timestamp_col).between(*bounds))
    if (date_col := day_column(timestamp_col)) in layout.hidden:
        df = df.where(col(date_col).between(*[bound.cast("date") for bound in bounds]))
    return df.drop(*layout.hidden)


def read_ranges(tables: Tables, name: str, keys_df: DataFrame) -> DataFrame:
    """Read a table, pruning the ID range partitions that cannot contain any key in ``keys_df``.

    Spark applies dynamic partition pruning at runtime, which requires a broadcast join. Only the
    distinct range numbers (at most 4096) are broadcast, so ``keys_df`` itself can be large.
    """
    scans, layout = _scan_parts(tables, name)
    df = union_all(scans)
    if isinstance(layout, IdRanges) and layout.key in keys_df.columns:
        # The filter is a no-op, but dynamic partition pruning requires one on the build side.
        ranges_df = (
            layout.locate(keys_df).groupBy(layout.column).count().where("count > 0")
        )
        df = df.join(broadcast(ranges_df), layout.column, "left_semi")
    return df.drop(*layout.hidden)


def read_keys(tables: Tables, name: str, keys_df: DataFrame) -> DataFrame:
    """Semi-join a table with ``keys_df``, using all columns of ``keys_df`` as the join key.

    Nulls never match. String comparisons ignore case and trailing spaces.
    """
    df = read_ranges(tables, name, keys_df)
    string_cols = [
        column for column in keys_df.columns if dict(df.dtypes)[column] == "string"
    ]
    normalised_cols = {
        folded_column(column): normalise_text(column) for column in string_cols
    }
    lookup_df = keys_df.withColumns(normalised_cols).drop(*string_cols).distinct()
    return lookup(
        df.withColumns(normalised_cols), lookup_df, lookup_df.columns, "left_semi"
    ).drop(*normalised_cols)


def read_joined(
    tables: Tables, name: str, parent_df: DataFrame, join_key: str
) -> DataFrame:
    """Inner-join a table with ``parent_df`` on ``join_key``.

    If both sides are bucketed by the join key, neither is shuffled. The table's hot keys are stored
    unbucketed and joined separately against only their few matching parent rows.
    """
    (bucketed_df, *hot_key_scans), layout = _scan_parts(tables, name)
    joined_dfs = [parent_df.join(bucketed_df.drop(*layout.hidden), join_key)]
    for hot_df in hot_key_scans:
        joined_dfs.append(
            lookup(
                hot_df,
                parent_df.join(
                    hot_df.select(join_key).distinct(), join_key, "left_semi"
                ),
                join_key,
            )
        )
    return union_all(joined_dfs)
