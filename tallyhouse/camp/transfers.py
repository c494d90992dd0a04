"""Student transfers between buildings for consecutive sessions."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    radians,
    sqrt,
    struct,
    substring_index,
    trim,
    when,
)

from tallyhouse.model import CAMP_MODEL
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.ordering import lead_value, scan_groups
from tallyhouse.plans.verdicts import get_model_tables
from tallyhouse.sources import Source, open_tables
from tallyhouse.sources.folders import materialize

EARTH_RADIUS_METRES = 6_371_000

_PERSON_TABLES = ("user", "parent", "student", "staff")
_REQUIRED_TABLES = (
    *_PERSON_TABLES,
    "building",
    "room",
    "class",
    "schedule",
    "student_schedule",
)


def building_transfers(spark: SparkSession, source: Source) -> DataFrame:
    """List consecutive session pairs where students change buildings, with the distance.

    Reads the loaded camp model, falling back to the raw lines that pass load validation.
    ``gap_seconds`` is the time between the sessions, negative if they overlap. ``distance_m`` is
    the great-circle distance, and is null unless both buildings have valid coordinates in plain
    decimal degrees.
    """
    tables = get_model_tables(open_tables(spark, source), CAMP_MODEL, _REQUIRED_TABLES)
    buildings = tables["building"].select(
        "building_id",
        _parse_coordinate_radians("latitude", 90),
        _parse_coordinate_radians("longitude", 180),
    )
    rooms = lookup(
        tables["room"].select("room_id", "building_id"), buildings, "building_id"
    )
    active_sessions = tables["schedule"].where("is_active")
    active_sessions = active_sessions.select(
        "schedule_id", "room_id", "class_date", "start_time", "end_time"
    )
    sessions = materialize(lookup(active_sessions, rooms, "room_id", "left"))

    session_starts = sessions.select("schedule_id", "class_date", "start_time")
    transfers = (
        scan_groups(
            lookup(tables["student_schedule"], session_starts, "schedule_id"),
            group=["student_id", "class_date"],
            order=["start_time", "schedule_id"],
            to_schedule_id=lead_value("schedule_id"),
        )
        .groupBy(col("schedule_id").alias("from_schedule_id"), "to_schedule_id")
        .agg(count("*").alias("students"))
    )
    for join_key, alias in {
        "from_schedule_id": "here",
        "to_schedule_id": "there",
    }.items():
        transfers = lookup(
            transfers,
            sessions.select("schedule_id", struct("*")).toDF(join_key, alias),
            join_key,
        )

    haversine = """pow(sin((there.latitude - here.latitude) / 2), 2) + cos(here.latitude)
        * cos(there.latitude) * pow(sin((there.longitude - here.longitude) / 2), 2)"""
    return (
        transfers.where("here.building_id != there.building_id")
        .withColumn("half_chord", sqrt(expr(haversine)))
        .selectExpr(
            "from_schedule_id",
            "to_schedule_id",
            "students",
            "bigint(there.start_time - here.end_time) AS gap_seconds",
            f"2 * {EARTH_RADIUS_METRES} * asin(IF(half_chord > 1, 1, half_chord)) AS distance_m",
        )
    )


def _parse_coordinate_radians(column: str, max_degrees: int) -> Column:
    """Parse decimal degrees into radians, returning null if malformed or out of range.

    The range check uses the string's digits so that floating-point rounding cannot let an
    out-of-range value pass.
    """
    text = trim(column)
    whole_degrees = F.abs(substring_index(text, ".", 1).try_cast("double"))
    in_range = (whole_degrees < max_degrees) | (
        (whole_degrees == max_degrees) & ~text.rlike(r"\.0*[1-9]")
    )
    is_valid = text.rlike(r"\A-?[0-9]+(\.[0-9]+)?\z") & in_range
    return when(is_valid, radians(text.try_cast("double"))).alias(column)
