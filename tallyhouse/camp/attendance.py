"""Attendance reports: class rosters and student retention."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, collect_set, count, first, lit, year

from tallyhouse.camp.enrolments import get_active_sessions, get_distinct_enrolments
from tallyhouse.camp.people import IS_STUDENT
from tallyhouse.functions.clock import age_in_years
from tallyhouse.functions.text import normalise_text, full_name
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.ordering import group_sum, position, scan_groups
from tallyhouse.sources import Source, open_store, open_tables
from tallyhouse.sources.folders import scratch_scope
from tallyhouse.sources.layouts import Partitioned


@scratch_scope()
def class_rosters(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Publish ``rosters`` with each active session's students, numbered in name order.

    The table is partitioned by class date. Numbering is distributed across tasks to handle skew,
    such as a session that the whole camp attends.
    """
    store = open_store(spark, source, target)
    students = (
        store["camp_users"]
        .where(IS_STUDENT)
        .select(
            col("user_id").alias("student_id"),
            full_name().alias("student_name"),
            normalise_text("last_name").alias("last_name"),
            normalise_text("first_name").alias("first_name"),
            "date_of_birth",
        )
    )
    sessions = get_active_sessions(store).select("schedule_id", "class_date")
    rosters = scan_groups(
        lookup(get_distinct_enrolments(store, sessions), students, "student_id"),
        group=["schedule_id"],
        order=["last_name", "first_name", "student_id"],
        position=position(),
        class_size=group_sum(lit(1)),
    ).select(
        "schedule_id",
        "student_id",
        "student_name",
        age_in_years("date_of_birth", "class_date").alias("age"),
        "position",
        "class_size",
        "class_date",
    )
    with store.change() as transaction:
        transaction.replace("rosters", rosters, Partitioned("class_date"))
    return store["rosters"].drop("class_date")


def student_retention(spark: SparkSession, source: Source) -> DataFrame:
    """Compute yearly retention for each student cohort, defined by first camp year."""
    tables = open_tables(spark, source)
    session_years = tables["camp_schedule"].select(
        "schedule_id", year("class_date").alias("year")
    )
    cohort_size = first("students").over(
        Window.partitionBy("first_year").orderBy("camp_year")
    )
    return (
        lookup(tables["student_schedule"], session_years, "schedule_id")
        .groupBy("student_id")
        .agg(collect_set("year").alias("years"))
        .selectExpr("array_min(years) AS first_year", "explode(years) AS camp_year")
        .groupBy("first_year", "camp_year")
        .agg(count("*").alias("students"))
        .withColumn("share", col("students") / cohort_size)
    )
