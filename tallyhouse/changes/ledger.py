"""Helpers for idempotent writes and id allocation."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, zeroifnull

from tallyhouse.sources import Draft, Store, Tables
from tallyhouse.sources.reads import read_ranges


def get_existing_rows(
    tables: Tables, table_name: str, df: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Return the stored rows whose key appears in ``df``.

    When ``df`` is small, Spark broadcasts its keys and avoids shuffling the stored table. For a
    table partitioned by id range, only the matching partitions are read.
    """
    keys = df.select(*key_columns)
    return read_ranges(tables, table_name, keys).join(
        keys, list(key_columns), "left_semi"
    )


def prune_to_range(
    tables: Tables, table_name: str, df: DataFrame, column: str
) -> Tables:
    """Return a mapping with only the named table, filtered to the range of ``column`` in ``df``.

    The mapping is empty if the table does not exist. When ids increase over time, the filter lets
    lookups of recent ids skip nearly all stored files.
    """
    if table_name not in tables:
        return {}
    min_value, max_value = df.agg(F.min(column), F.max(column)).first()
    return {
        table_name: tables[table_name].where(
            col(column).between(lit(min_value), lit(max_value))
        )
    }


def filter_new_rows(
    df: DataFrame, tables: Tables, table_name: str, key_columns: Sequence[str]
) -> DataFrame:
    """Return the rows whose key is not in the table, or all rows if the table does not exist."""
    if table_name not in tables:
        return df
    return df.join(
        get_existing_rows(tables, table_name, df, key_columns),
        list(key_columns),
        "left_anti",
    )


def append_new_rows(
    draft: Draft, table_name: str, df: DataFrame, key_columns: Sequence[str]
) -> None:
    draft.append(table_name, filter_new_rows(df, draft, table_name, key_columns))


def next_id(tables: Store | Draft, table_name: str, column: str) -> int:
    """Return the highest id ever used in the table plus one, or 1 if none has been used."""
    return get_next_available_id(tables, table_name, tables[table_name].select(column))


def get_next_available_id(
    tables: Store | Draft, table_name: str, used_ids: DataFrame
) -> int:
    """Like ``next_id``, but read the ids from the single-column DataFrame ``used_ids``."""
    candidate_id = used_ids.agg(zeroifnull(F.max(*used_ids.columns))).first()[0] + 1
    return max(
        candidate_id,
        tables.marks.get(_get_id_watermark_key(tables, table_name), candidate_id),
    )


def retire_ids(draft: Draft, table_name: str, deleted_ids: DataFrame) -> None:
    """Advance the table's id watermark past the deleted ids so that they are never reused."""
    draft.marks[_get_id_watermark_key(draft, table_name)] = get_next_available_id(
        draft, table_name, deleted_ids
    )


def _get_id_watermark_key(tables: Store | Draft, table_name: str) -> str:
    return f"next_id.{tables.stored_name(table_name)}"
