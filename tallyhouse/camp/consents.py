"""Validity periods of activity permissions and medical releases."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    expr,
    lit,
    unix_date,
)

from tallyhouse.camp.enrolments import get_active_sessions
from tallyhouse.functions.labels import first_matching_label
from tallyhouse.model.camp import CONSENT, CONSENT_WITH_EXCEPTIONS, NO_CONSENT
from tallyhouse.operators.intervals import max_preceding_end
from tallyhouse.operators.joins import lookup, union_all
from tallyhouse.sources import Source, Tables, open_tables

# Ordered from strictest to most permissive.
RELEASE_TYPES = {
    "non_consent": NO_CONSENT,
    "exception": CONSENT_WITH_EXCEPTIONS,
    "consent": CONSENT,
}

# Sentinel epoch day for open-ended periods, later than any valid date.
_OPEN_END_DAY = 2**31


def _get_consent_periods(tables: Tables, consent_kind: str) -> DataFrame:
    """Return the non-empty periods for ``consent_kind``, with ``last_day`` as an epoch day."""
    return (
        tables["student_consents"]
        .where(col("consent_kind") == consent_kind)
        .where("end_date IS NULL OR end_date >= start_date")
        .withColumn("last_day", coalesce(unix_date("end_date"), lit(_OPEN_END_DAY)))
        .select("student_id", "type_id", "start_date", "last_day")
    )


def merge_permission_periods(spark: SparkSession, source: Source) -> DataFrame:
    """Merge overlapping and adjacent permissions into continuous periods per student and type.

    Permissions are pre-aggregated so the windows process one row per start date, regardless of
    how many permissions a student has.
    """
    group_keys = ["student_id", "type_id"]
    covered_until = max_preceding_end(group_keys, "start_date", "last_day")
    follows_gap = unix_date("start_date") > covered_until + 1
    return (
        _get_consent_periods(open_tables(spark, source), "permission")
        .groupBy(*group_keys, "start_date")
        .agg(F.max("last_day").alias("last_day"), count("*").alias("permissions"))
        .withColumn("follows_gap", follows_gap)
        .withColumn(
            "run",
            count_if("follows_gap").over(
                Window.partitionBy(group_keys).orderBy("start_date")
            ),
        )
        .groupBy(*group_keys, "run")
        .agg(
            F.min("start_date").alias("start_date"),
            expr(
                f"date_from_unix_date(int(nullif(max(last_day), {_OPEN_END_DAY}))) AS end_date"
            ),
            F.sum("permissions").alias("permissions"),
        )
        .drop("run")
    )


def medical_release_coverage(spark: SparkSession, source: Source) -> DataFrame:
    """Return the medical release in effect on each day a student attends camp.

    The strictest release covering the day takes precedence. To avoid a range join, attendance
    days and releases are unioned into one timeline per student, with a running maximum of the end
    day for each release type.
    """
    tables = open_tables(spark, source)
    attendance = lookup(
        tables["student_schedule"], get_active_sessions(tables), "schedule_id"
    )
    events = [
        attendance.selectExpr("student_id", "class_date AS day", "true AS at_camp"),
        _get_consent_periods(tables, "release").withColumnRenamed("start_date", "day"),
    ]
    last_day_aggs = [
        expr(f"max(last_day) FILTER (WHERE type_id = {type_id}) AS {status}")
        for status, type_id in RELEASE_TYPES.items()
    ]
    running_window = Window.partitionBy("student_id").orderBy("day")
    coverage_flags = {
        status: (F.max(status).over(running_window) >= unix_date("day")).eqNullSafe(
            True
        )
        for status in RELEASE_TYPES
    }
    return (
        union_all(events)
        .groupBy("student_id", "day")
        .agg(bool_or("at_camp").alias("at_camp"), *last_day_aggs)
        .withColumns(coverage_flags)
        .where("at_camp")
        .select(
            "student_id",
            col("day").alias("class_date"),
            first_matching_label(
                {status: status for status in RELEASE_TYPES}, otherwise="none"
            ).alias("status"),
            (sum(col(status).cast("int") for status in RELEASE_TYPES) > 1).alias(
                "conflicting"
            ),
        )
    )
