"""Existence checks, implemented as EXISTS subqueries that short-circuit on the first row."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, lit, struct


def check_non_empty(
    dfs_by_key: Mapping[tuple[str, ...], DataFrame], key_columns: Sequence[str]
) -> DataFrame:
    """Return each DataFrame's key, in ``key_columns``, and whether it has rows (``is_present``).

    Evaluation is lazy. When the result is read, Spark runs all subqueries concurrently, and each
    task stops reading as soon as it finds a row.
    """
    result_structs = [
        struct(*map(lit, key), df.exists()) for key, df in dfs_by_key.items()
    ]
    single_row_df = next(iter(dfs_by_key.values())).sparkSession.range(
        1, numPartitions=1
    )
    results_df = single_row_df.select(array(*result_structs).alias("answers"))
    return results_df.selectExpr("inline(answers)").toDF(*key_columns, "is_present")


def raise_if_any_rows(dfs_by_error: Mapping[Exception, DataFrame]) -> None:
    """Raise the first error whose DataFrame is non-empty. All are checked in one query plan."""
    if dfs_by_error:
        single_row_df = next(iter(dfs_by_error.values())).sparkSession.range(
            1, numPartitions=1
        )
        [exists_flags] = single_row_df.select(
            *[df.exists() for df in dfs_by_error.values()]
        ).collect()
        for error, has_rows in zip(dfs_by_error, exists_flags):
            if has_rows:
                raise error
