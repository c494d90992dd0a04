"""Overlaps and unions of intervals."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.operators.joins import ROWS_PER_SALT_BUCKET, salted_join


def _hour_bucket_sql(seconds_sql: str) -> str:
    """Build SQL that converts seconds since midnight to an hour, clamped to 0-23."""
    return f"least(greatest(({seconds_sql}) div 3600, 0), 23)"


def find_overlapping_pairs(
    sessions_df: DataFrame,
    group: Sequence[str],
    key: str,
    rows_per_bucket: int = ROWS_PER_SALT_BUCKET,
) -> DataFrame:
    """Return each pair of overlapping sessions in a group once. Adjacent sessions do not overlap.

    Sessions run from ``start_time`` to a later ``end_time``, both times of day. Two overlap when
    the later one starts during the earlier one, so each is compared only with those that start in
    an hour it spans. Returns the group, ``first_<key>``, ``second_<key>`` and ``overlap_seconds``.
    """
    active_hours_df = sessions_df.selectExpr(
        *group,
        key,
        "start_time",
        "end_time",
        f"explode(sequence({_hour_bucket_sql('start_time')}, {_hour_bucket_sql('end_time - 1')})) AS hour",
    )
    start_hours_df = sessions_df.selectExpr(
        *group,
        f"{key} AS later_key",
        "start_time AS later_start",
        "end_time AS later_end",
        f"{_hour_bucket_sql('start_time')} AS hour",
    )
    return (
        salted_join(
            active_hours_df,
            start_hours_df,
            [*group, "hour"],
            "later_key",
            rows_per_bucket,
        )
        .where(
            f"start_time < later_start OR (start_time = later_start AND {key} < later_key)"
        )
        .where("later_start < end_time")
        .selectExpr(
            *group,
            f"least({key}, later_key) AS first_{key}",
            f"greatest({key}, later_key) AS second_{key}",
            "bigint(least(end_time, later_end)) - later_start AS overlap_seconds",
        )
    )


def max_preceding_end(
    group: Sequence[str], start_column: str, end_column: str
) -> Column:
    """Return the latest end among the group's intervals that start before the current one.

    Aggregate the intervals to one row per group and start first. The window size is then bounded
    by the number of possible dates or times, regardless of the group's original row count.
    """
    window = (
        Window.partitionBy(*group)
        .orderBy(start_column)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return F.max(end_column).over(window)
