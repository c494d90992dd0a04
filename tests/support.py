"""Test helpers for building small tables, comparing results and inspecting query plans."""

import re
from collections import Counter
from collections.abc import Iterable, Mapping
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow
import pyarrow.parquet
from pyspark import Accumulator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.operators import ordering
from tallyhouse.sources.tables import SCHEMAS

# Lower the AQE thresholds so a partition of a few kilobytes counts as skewed.
LOW_SKEW_THRESHOLD_CONF = {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.shuffle.partitions": "32",
}


def arrow_table(name: str, rows: Iterable[dict]) -> pyarrow.Table:
    """Build an Arrow table with the named input table's schema. Omitted fields are null."""
    return pyarrow.Table.from_pylist(
        list(rows), to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    )


def make_tables(spark: SparkSession, **rows: list[dict]) -> dict[str, DataFrame]:
    tables = {name: arrow_table(name, table_rows) for name, table_rows in rows.items()}
    return {
        name: spark.createDataFrame(table, SCHEMAS[name])
        for name, table in tables.items()
    }


def write_tables(folder: Path, **rows: list[dict]) -> str:
    """Write all input tables to a folder as Parquet. Omitted tables are written empty."""
    for name in SCHEMAS:
        table = arrow_table(name, rows.get(name, []))
        pyarrow.parquet.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def run_duckdb_sql(sql: str, folder: str) -> pyarrow.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()


def _to_hashable(value):
    if isinstance(value, float):
        return float(f"{value:.10g}")
    return tuple(value) if isinstance(value, list) else value


def row_multiset(result: DataFrame | pyarrow.Table | Iterable[tuple]) -> Counter:
    """Return the rows as a multiset, ignoring order and preserving duplicates."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pyarrow.Table):
        result = zip(*[column.to_pylist() for column in result.columns])
    return Counter(tuple(map(_to_hashable, row)) for row in result)


def assert_rows(result: DataFrame, expected: DataFrame | Iterable[tuple]) -> None:
    actual = row_multiset(result)
    expected = row_multiset(expected)
    extra = list(actual - expected)
    missing = list(expected - actual)
    assert (
        not extra and not missing
    ), f"extra rows {extra[:3]}, missing rows {missing[:3]}"


def assert_matches_sql(result: DataFrame, sql: str, folder: str) -> int:
    """Assert that the result matches a DuckDB query and return the number of rows compared."""
    expected = run_duckdb_sql(sql, folder)
    assert result.columns == expected.column_names
    assert_rows(result, expected)
    return len(expected)


def values(df: DataFrame, column: str) -> list:
    return sorted(row[0] for row in df.select(column).collect())


def physical_plan(df: DataFrame) -> str:
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def pushed_filters(df: DataFrame) -> list[str]:
    """Return the filters pushed down to each scan in the physical plan."""
    with session_settings(
        df.sparkSession, {"spark.sql.maxMetadataStringLength": "1000"}
    ):
        return re.findall(r"PushedFilters: \[(.*?)\], ReadSchema", physical_plan(df))


def executed_plan(df: DataFrame) -> str:
    """Run the query and return the final physical plan after adaptive query execution."""
    df.collect()
    return physical_plan(df)


def plan_metrics(df: DataFrame, operator: str, metric: str) -> list[int]:
    """Run the query and return a metric for each matching operator, including in subqueries."""

    def to_list(scala_seq) -> list:
        return [scala_seq.apply(index) for index in range(scala_seq.size())]

    df.collect()
    metric_values = []
    stack = [df._jdf.queryExecution().executedPlan()]
    while stack:
        node = stack.pop()
        node_type = node.getClass().getSimpleName()
        if node_type == operator:
            metric_values.append(node.metrics().apply(metric).value())
        if node_type == "AdaptiveSparkPlanExec":
            stack.append(node.executedPlan())
        elif node_type.endswith("QueryStageExec"):
            stack.append(node.plan())
        else:
            stack += to_list(node.children()) + to_list(node.subqueries())
    return sorted(metric_values)


def scanned_rows(df: DataFrame) -> int:
    """Count the rows read from Parquet after data skipping but before row-level filtering."""
    return sum(plan_metrics(df, "FileSourceScanExec", "numOutputRows"))


def with_read_counter(rows: DataFrame, counter: Accumulator) -> DataFrame:
    """Return the rows unchanged, incrementing the accumulator each time a row is read."""

    def count_rows(batches):
        for batch in batches:
            counter.add(len(batch))
            yield batch

    return rows.mapInArrow(count_rows, rows.schema)


@contextmanager
def session_settings(spark: SparkSession, settings: Mapping[str, str]):
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def as_if_large(spark: SparkSession):
    """Simulate large tables: split into blocks and disable auto-broadcast and AQE coalescing."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, settings), patch.object(ordering, "MIN_BLOCK_ROWS", 1):
        yield
