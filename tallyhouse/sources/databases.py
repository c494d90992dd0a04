"""Stored tables under qualified names, such as ``expense.report``, in the session's own catalog.

A model's database holds one view for each table, with its text collated. The view reads an
external table over exactly the folders of one version, so a query that has been planned keeps
seeing its version while the names move on. The catalog owns no rows: dropping it loses nothing.
"""

from collections.abc import Iterable, Mapping
from hashlib import sha256
from threading import RLock
from urllib.parse import unquote

from pyspark.sql import SparkSession

from tallyhouse.functions.patterns import COLLATION
from tallyhouse.sources.folders import new_scratch_path
from tallyhouse.sources.layouts import Bucketed, IdRanges, Partitioned, TableFiles

FILES_DATABASE = "tallyhouse_files"

# Hold this lock to update the catalog or to resolve several views at a consistent version.
CATALOG_LOCK = RLock()

_OWNER_COMMENT_PREFIX = "Tables of the tallyhouse store "


def external_table_query(
    spark: SparkSession, table_path: str, files: TableFiles
) -> str:
    """Register ``files`` as an external table with any bucket metadata and return SQL to read it."""
    name = f"{FILES_DATABASE}.t{sha256(repr((table_path, files)).encode()).hexdigest()[:32]}"
    layout = files.layout
    clauses = "PARTITIONED BY (`write`)"
    if isinstance(layout, Partitioned | IdRanges):
        clauses = f"PARTITIONED BY (`write`, `{layout.column}`)"
    if isinstance(layout, Bucketed):
        clauses += f" CLUSTERED BY ({layout.key}) SORTED BY ({layout.key})"
        clauses += f" INTO {layout.buckets:d} BUCKETS"
    with CATALOG_LOCK:
        if not spark.catalog.tableExists(name):
            _create_database(spark, FILES_DATABASE)
            spark.sql(
                f"CREATE TABLE {name} ({files.schema}, `write` string) USING parquet "
                f"{clauses} LOCATION {_quote_literal(table_path)}"
            )
            if files.folders:
                spark.sql(
                    f"ALTER TABLE {name} ADD {' '.join(map(_partition_spec, files.folders))}"
                )
    # Spark only computes this table's size statistics when the query has a partition filter.
    columns = ", ".join(f"`{column}`" for column in files.types)
    return f"SELECT {columns} FROM {name} WHERE `write` IS NOT NULL"


def get_store_root(spark: SparkSession, database: str) -> str | None:
    """Return the root path of the store that owns the database, if any."""
    if not spark.catalog.databaseExists(database):
        return None
    description = spark.catalog.getDatabase(database).description or ""
    return (
        description.removeprefix(_OWNER_COMMENT_PREFIX)
        if description.startswith(_OWNER_COMMENT_PREFIX)
        else None
    )


def is_database_available(spark: SparkSession, database: str) -> bool:
    """Return whether the database name is unused or was released by the store that owned it."""
    return (
        not spark.catalog.databaseExists(database)
        or get_store_root(spark, database) == ""
    )


def register_store_views(
    spark: SparkSession, database: str, root: str, tables: Mapping[str, TableFiles]
) -> None:
    """Create or replace views over the store at ``root``, creating the database if needed."""
    with CATALOG_LOCK:
        if (
            spark.catalog.databaseExists(database)
            and get_store_root(spark, database) is None
        ):
            raise ValueError(f"The catalog has another database named {database}")
        _create_database(spark, database)
        spark.sql(
            f"COMMENT ON DATABASE {database} IS {_quote_literal(_OWNER_COMMENT_PREFIX + root)}"
        )
        for name, files in tables.items():
            columns = ", ".join(
                (
                    f"`{col}` COLLATE {COLLATION} AS `{col}`"
                    if dtype == "string"
                    else f"`{col}`"
                )
                for col, dtype in files.types.items()
            )
            queries = [
                external_table_query(spark, f"{root}/{name}", part)
                for part in files.parts()
            ]
            spark.sql(
                f"CREATE OR REPLACE VIEW {database}.`{name}` AS "
                f"SELECT {columns} FROM ({' UNION ALL '.join(queries)})"
            )


def drop_store_views(
    spark: SparkSession, database: str, view_names: Iterable[str]
) -> None:
    """Drop a store's views and release the database. Do nothing if no store owns it."""
    with CATALOG_LOCK:
        if get_store_root(spark, database):
            spark.sql(
                f"COMMENT ON DATABASE {database} IS {_quote_literal(_OWNER_COMMENT_PREFIX)}"
            )
            for name in view_names:
                spark.sql(f"DROP VIEW IF EXISTS {database}.`{name}`")


def _create_database(spark: SparkSession, database: str) -> None:
    """Create the database at an empty location so a cascading drop cannot delete store data."""
    location = _quote_literal(new_scratch_path(spark, "database"))
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION {location}")


def _partition_spec(folder: str) -> str:
    pairs = (segment.split("=", 1) for segment in folder.split("/"))
    spec = ", ".join(
        f"`{column}` = {_quote_literal(unquote(value))}" for column, value in pairs
    )
    return f"PARTITION ({spec})"


def _quote_literal(text: str) -> str:
    return "'{}'".format(text.replace("\\", "\\\\").replace("'", "\\'"))
