"""Utilities for scratch directories and small metadata files on the cluster's shared storage."""

import tempfile
from collections.abc import Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Skip the _SUCCESS marker for directories that are only read after the write returns.
NO_SUCCESS_FILE_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}

_cleanup: ContextVar[ExitStack | None] = ContextVar("scratch_cleanup", default=None)


def shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured except in local mode."""
    folder = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder.rstrip("/")
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tallyhouse-"))
    return spark.sparkContext.getCheckpointDir()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique scratch path under the shared directory."""
    return f"{shared_folder(spark)}/tallyhouse/{purpose}-{uuid4().hex}"


def materialize(
    rows: DataFrame,
    partition_by: Sequence[str] = (),
    options: Mapping[str, int] | None = None,
) -> DataFrame:
    """Write a DataFrame to shared storage and read it back so it is computed only once.

    The result survives executor loss and gives the planner accurate size statistics for downstream
    joins. The files are deleted when the application or an enclosing ``scratch_scope`` exits.
    ``options`` are passed to the Parquet writer.
    """
    folder = _write_scratch(rows, partition_by, **(options or {}))
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def materialize_partitioned(
    rows: DataFrame, partition_col: str
) -> tuple[DataFrame, set[str]]:
    """Materialize with one partition per value and return the DataFrame and partition values.

    Values are parsed from directory names, so they should not require path escaping.
    """
    spark = rows.sparkSession
    folder = _write_scratch(rows, [partition_col])
    values = {
        entry.partition("=")[2] for entry in list_names(spark, folder) if "=" in entry
    }
    return spark.read.schema(rows.schema).parquet(folder), values


def _write_scratch(rows: DataFrame, partition_by: Sequence[str], **options: int) -> str:
    spark = rows.sparkSession
    folder = new_scratch_path(spark, "scratch")
    rows.write.options(**NO_SUCCESS_FILE_OPTIONS, **options).partitionBy(
        *partition_by
    ).parquet(folder)
    file_system, path = locate(spark, folder)
    if (cleanup := _cleanup.get()) is None:
        file_system.deleteOnExit(path)
    else:
        cleanup.callback(file_system.delete, path, True)
    return folder


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the scratch tables that ``materialize`` wrote inside the block.

    Also works as a decorator for jobs whose result is read from a store and therefore does not
    depend on scratch tables.
    """
    with ExitStack() as cleanup:
        cleanup.callback(_cleanup.reset, _cleanup.set(cleanup))
        yield


def rebalance_by(rows: DataFrame, partition_col: str | None) -> DataFrame:
    """Rebalance by ``partition_col``, if given, ahead of a partitioned write.

    Rebalancing writes each small partition as a single file and splits large ones across tasks.
    """
    return rows.hint("rebalance", partition_col) if partition_col else rows


def locate(spark: SparkSession, location: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for any URI that Spark can read."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return a fully qualified URI that readers, writers and the catalog resolve identically."""
    file_system, path = locate(spark, location)
    return file_system.makeQualified(path).toString()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return a directory's sorted entry names, or an empty list if it does not exist."""
    file_system, path = locate(spark, folder)
    if not file_system.exists(path):
        return []
    return sorted(status.getPath().getName() for status in file_system.listStatus(path))


def read_text(spark: SparkSession, location: str) -> str:
    file_system, path = locate(spark, location)
    stream = file_system.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def publish_text(spark: SparkSession, location: str, text: str) -> bool:
    """Atomically create a small text file. Return False if it already exists."""
    file_system, path = locate(spark, location)
    if file_system.exists(path):
        return False
    temp_path = path.suffix(f".{uuid4().hex}.tmp")
    stream = file_system.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    return file_system.rename(temp_path, path)
