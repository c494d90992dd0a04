"""Spark session configuration and utilities for parallel execution."""

from collections.abc import Callable, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

SETTINGS = {
    # Adaptive query execution (AQE) splits skewed join partitions across tasks.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split them even if a downstream operation on the same key then needs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Above 2000 shuffle partitions, Spark would otherwise average block sizes and miss the skew.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # When there are too many join keys to broadcast (up to a few million), prefilter the large
    # table before the shuffle with a runtime Bloom filter of at most 8 MiB.
    "spark.sql.optimizer.runtime.bloomFilter.creationSideThreshold": "64MB",
    "spark.sql.optimizer.runtime.bloomFilter.applicationSideScanSizeThreshold": "1GB",
    "spark.sql.optimizer.runtime.bloomFilter.expectedNumItems": "4000000",
    "spark.sql.optimizer.runtime.bloomFilter.numBits": str(1 << 26),
    # Bucketed tables are written sorted, so joins can skip the sort.
    "spark.sql.legacy.bucketedTableScan.outputOrdering": "true",
    # Limit memory use: the JVM and the Python worker both hold several copies of each Arrow batch.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(12 << 20),
    # Recording the Python call site of every column operation makes plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Loads and iterative jobs run many small plans that generate the same code. Cache the compiled
    # code, and avoid fetching session-specific classes from the driver during compilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

CONCURRENT_JOBS = 8


def build_session(overrides: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session. Set master and resources via ``spark-submit`` or ``overrides``."""
    config = {**SETTINGS, **(overrides or {})}
    return SparkSession.builder.appName("tallyhouse").config(map=config).getOrCreate()


def shuffle_tasks(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def repartition_if_needed(df: DataFrame, *range_cols: str) -> DataFrame:
    """Repartition for expensive per-row work if there are fewer input files than cores.

    Uses range partitioning if ``range_cols`` are given. These columns should not be skewed.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    if not 0 < len(df.inputFiles()) < num_cores:
        return df
    return (
        df.repartitionByRange(num_cores, *range_cols)
        if range_cols
        else df.repartition(num_cores)
    )


class JobPool(ThreadPoolExecutor):
    """Thread pool that runs Spark jobs concurrently so large tables do not block small ones.

    Jobs inherit the caller's scratch scope, job group and tags, and can be cancelled by that
    group or those tags.
    """

    def __init__(self, spark: SparkSession):
        super().__init__(CONCURRENT_JOBS)
        self._spark = spark

    def submit(self, job: Callable, /, *args, **kwargs) -> Future:
        wrapped_job = inheritable_thread_target(self._spark)(job)
        return super().submit(copy_context().run, wrapped_job, *args, **kwargs)
