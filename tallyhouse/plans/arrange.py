"""Rewrite stored tables with a new layout or compact their files, without changing the data.

Readers see the old files until the new ones have been read back and verified by control totals.
"""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, struct

from tallyhouse.functions.text import normalise_for_comparison
from tallyhouse.model import MODELS, Kind, Model, Table, resolve
from tallyhouse.operators.control_totals import (
    compute_control_totals,
    verify_control_totals,
)
from tallyhouse.operators.joins import lookup, union_all
from tallyhouse.plans.load import load_if_missing
from tallyhouse.sources import Source, Store, open_store
from tallyhouse.sources.folders import materialize
from tallyhouse.sources.layouts import Bucketed, IdRanges, Layout, Sorted
from tallyhouse.sources.tables import literal_table


def rewrite_tables(store: Store, layouts: Mapping[str, Layout]) -> Store:
    """Rewrite tables with the given layouts and commit atomically if the control totals match."""
    layouts = {store.stored_name(name): layout for name, layout in layouts.items()}
    if layouts:
        with store.change() as draft:
            for name, layout in layouts.items():
                draft.replace(name, store[name], layout)
            verify_control_totals(draft, compute_control_totals(store, layouts))
    return store


def ensure_layouts(store: Store, **layouts: Layout) -> Store:
    """Rewrite the tables that do not already have the requested layout, and return the store."""
    current = {name: files.layout for name, files in store.files.items()}
    outdated = [
        name
        for name in layouts
        if current.get(store.stored_name(name)) != layouts[name]
    ]
    return rewrite_tables(store, {name: layouts[name] for name in outdated})


def compact_files(store: Store, tables: Sequence[str] = ()) -> DataFrame:
    """Compact tables (by default, all with appended files) and return before/after file counts.

    Layouts are preserved. Run periodically on a stream's store, while the stream is stopped.
    """
    write_dirs = {
        name: {folder.split("/")[0] for folder in files.parts()[0].folders}
        for name, files in store.files.items()
    }
    names = [_resolve_table_name(store, name) for name in tables] or [
        n for n in write_dirs if len(write_dirs[n]) > 1
    ]
    return _rewrite_and_count_files(
        store, {name: store.files[name].layout for name in names}
    )


def sort_table(
    store: Store, table: str, order: Sequence[str], bloom_filters: Sequence[str] = ()
) -> DataFrame:
    """Apply a sorted layout so that filters on these columns can skip most row groups."""
    name = _resolve_table_name(store, table)
    types = store.files[name].types
    filter_cols = dict.fromkeys([*order, *bloom_filters])
    if unknown := [column for column in filter_cols if column not in types]:
        raise ValueError(f"{name} has no column {', '.join(unknown)}")
    timestamp_cols = tuple(
        column for column in order if types[column] == "timestamp_ntz"
    )
    string_cols = tuple(column for column in filter_cols if types[column] == "string")
    layout = Sorted(
        tuple(order), tuple(bloom_filters), timestamp_cols, texts=string_cols
    )
    return _rewrite_and_count_files(store, {name: layout})


def bucket_tables(
    store: Store, tables: Sequence[str], key: str, buckets: int
) -> DataFrame:
    """Bucket tables by a key so that joins and aggregations on it avoid a shuffle."""
    layout = Bucketed(key, buckets)
    return _rewrite_and_count_files(
        store, {_resolve_table_name(store, name): layout for name in tables}
    )


def partition_by_ids(
    store: Store, table: str, key: str, width: int = IdRanges.width
) -> DataFrame:
    """Partition a table by ID range so that a batch only touches the partitions with its keys."""
    return _rewrite_and_count_files(
        store, {_resolve_table_name(store, table): IdRanges(key, width)}
    )


def _resolve_table_name(store: Store, table: str) -> str:
    name = resolve(table)[1].name if "." in table else store.stored_name(table)
    if name not in store.files:
        raise ValueError(f"{store.root} has no table named {table}")
    return name


def _rewrite_and_count_files(store: Store, layouts: Mapping[str, Layout]) -> DataFrame:
    files_before = {name: len(store[name].inputFiles()) for name in layouts}
    rewrite_tables(store, layouts)
    counts = [
        (name, files_before[name], len(store[name].inputFiles())) for name in layouts
    ]
    return literal_table(
        store.spark, counts, "table_name string, files_before int, files int"
    )


def rewrite_in_key_order(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    load_time: datetime | None = None,
    rows_per_group: int = Sorted.rows_per_group,
) -> DataFrame:
    """Sort both models' tables by key and return each row's key and storage position.

    Models missing from the target are loaded first.
    """
    store = open_store(spark, source, target)
    for model in MODELS:
        load_if_missing(store, model, load_time)
    return sort_by_keys(store, rows_per_group)


def sort_by_keys(
    store: Store, rows_per_group: int = Sorted.rows_per_group
) -> DataFrame:
    """Sort the loaded models' keyed tables by key and return each row's key and storage position.

    Rows are sorted ascending within each file and the files' key ranges do not overlap, so point
    and range reads can skip unrelated data. Later updates, deletes and refreshes preserve the
    order. Appended rows are only sorted among themselves until this is run again.
    """
    keyed_tables = [
        (model, table) for model in store.models for table in model.tables if table.key
    ]
    if not keyed_tables:
        raise ValueError(f"Load a model first; {store.root} has none")
    layouts = {
        table.name: Sorted(table.key, rows_per_group=rows_per_group)
        for _, table in keyed_tables
    }
    rewrite_tables(store, layouts)

    locations_df = union_all(
        _read_key_locations(store[table.name], model, table)
        for model, table in keyed_tables
    )
    cumulative_window = Window.partitionBy("table_name").orderBy("sort_key")
    file_offsets_df = materialize(
        locations_df.where("row_index = 0")
        .join(locations_df.groupBy("file").count(), "file")
        .select(
            "file",
            (F.sum("count").over(cumulative_window) - col("count")).alias(
                "rows_before"
            ),
        )
    )
    return lookup(locations_df, file_offsets_df, "file").selectExpr(
        "model_name", "table_name", "row_key", "rows_before + row_index + 1 AS position"
    )


def _read_key_locations(df: DataFrame, model: Model, table: Table) -> DataFrame:
    """Return each row's file path, row index, and key in both string and sortable form."""
    string_keys = [
        normalise_for_comparison(df, name).cast("string") for name in table.key
    ]
    numeric_keys = [
        lit(0) if table[name].is_text or table[name].kind is Kind.DATE else col(name)
        for name in table.key
    ]
    sort_key_parts = [
        struct(number.cast("bigint").alias("number"), text.alias("text"))
        for number, text in zip(numeric_keys, string_keys)
    ]
    return df.select(
        lit(model.name).alias("model_name"),
        lit(table.name).alias("table_name"),
        array(*string_keys).alias("row_key"),
        array(*sort_key_parts).alias("sort_key"),
        col("_metadata.file_path").alias("file"),
        "_metadata.row_index",
    )
