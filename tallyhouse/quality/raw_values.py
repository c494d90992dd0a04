"""Pre-load validation and type conversion of individual literals in raw lines."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, when

from tallyhouse.functions.clock import resolve_run_time
from tallyhouse.functions.labels import first_matching_label
from tallyhouse.functions.literals import parse_literal, is_relative_time
from tallyhouse.model import CAMP_MODEL, EXPENSE_MODEL, Kind, Model
from tallyhouse.operators.joins import lookup
from tallyhouse.plans.raw_lines import (
    filter_model_lines,
    get_literal,
    find_invalid_literals,
    find_missing_values,
    filter_well_formed,
)
from tallyhouse.sources import Source, open_tables

REPORT_DATES = ("creation_date", "approve_date", "paid_date")
UID_STATUSES = {"missing": "text IS NULL", "invalid": "uid IS NULL"}


def _read_well_formed_lines(
    spark: SparkSession, source: Source, model: Model, table: str
) -> DataFrame:
    return filter_well_formed(
        filter_model_lines(open_tables(spark, source)["load_rows"], model, table),
        [model],
    )


def _convert_column(name: str, kind: Kind, load_time: datetime | None = None) -> Column:
    return parse_literal(get_literal(name), kind, load_time=load_time).alias(name)


def check_required_values(spark: SparkSession, source: Source) -> DataFrame:
    """Find required values that are omitted or null in raw lines. Empty strings are allowed."""
    return find_missing_values(open_tables(spark, source)["load_rows"]).selectExpr(
        "line_id", "table_name", "field.name AS column_name"
    )


def check_value_fits(spark: SparkSession, source: Source) -> DataFrame:
    """Find every raw value that is too wide, out of range or unconvertible for its column."""
    return find_invalid_literals(open_tables(spark, source)["load_rows"]).selectExpr(
        "line_id", "table_name", "field.name AS column_name", "rule"
    )


def convert_schedule_times(spark: SparkSession, source: Source) -> DataFrame:
    """Parse raw schedule dates and times into typed values and compute session durations."""
    return (
        _read_well_formed_lines(spark, source, CAMP_MODEL, "schedule")
        .select(
            "line_id",
            _convert_column("class_date", Kind.DATE),
            _convert_column("start_time", Kind.TIME),
            _convert_column("end_time", Kind.TIME),
        )
        .withColumn("length_seconds", expr("end_time - start_time"))
    )


def convert_user_uids(spark: SparkSession, source: Source) -> DataFrame:
    """Validate and normalise raw user UIDs, and count the users per UID."""
    users = _read_well_formed_lines(spark, source, CAMP_MODEL, "user").select(
        "line_id", get_literal("uid").alias("text"), _convert_column("uid", Kind.UUID)
    )
    duplicate_uids = users.groupBy("uid").count().where("count > 1")
    return lookup(users, duplicate_uids, "uid", "left").select(
        "line_id",
        "uid",
        first_matching_label(UID_STATUSES, otherwise="valid").alias("status"),
        expr("IF(uid IS NULL, NULL, coalesce(count, 1)) AS holders"),
    )


def stamp_report_dates(
    spark: SparkSession, source: Source, load_time: datetime | None = None
) -> DataFrame:
    """Parse raw report dates, resolving ``now`` and ``now-N`` against a single ``load_time``.

    ``load_time`` defaults to the current local time, read once.
    """
    load_time = resolve_run_time(load_time)
    relative_flags = [
        when(is_relative_time(get_literal(name)), 1).otherwise(0)
        for name in REPORT_DATES
    ]
    return _read_well_formed_lines(spark, source, EXPENSE_MODEL, "report").select(
        "line_id",
        *[_convert_column(name, Kind.DATETIME, load_time) for name in REPORT_DATES],
        sum(relative_flags).alias("stamped"),
    )
