"""Timetable jobs: booking conflicts, staffing, room utilization and change notifications."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr, isnotnull, trunc

from tallyhouse.camp.enrolments import (
    get_active_sessions,
    get_distinct_enrolments,
    get_positive_duration_sessions,
)
from tallyhouse.camp.people import IS_STAFF, IS_STUDENT, build_role_condition
from tallyhouse.functions.labels import first_matching_label
from tallyhouse.model.camp import INSTRUCTOR
from tallyhouse.operators.intervals import max_preceding_end, find_overlapping_pairs
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.ordering import number_rows
from tallyhouse.sources import Source, Tables, open_store, open_tables
from tallyhouse.sources.folders import materialize, scratch_scope

STAFFING_PROBLEMS = {
    "unassigned": "staff_id IS NULL",
    "not_staff": f"NOT ({IS_STAFF})",
    "not_employed": "class_date < start_date OR class_date > end_date",
    "inactive": "NOT is_active",
    "not_instructor": f"NOT {build_role_condition(INSTRUCTOR)}",
}


def booking_conflicts(spark: SparkSession, source: Source) -> DataFrame:
    """Find rooms and staff that are booked for two sessions at once."""
    bookings = (
        get_positive_duration_sessions(open_tables(spark, source))
        .selectExpr(
            "*",
            "stack(2, 'room', room_id, 'staff', staff_id) AS (resource, resource_id)",
        )
        .where("resource_id IS NOT NULL")
    )
    pairs = find_overlapping_pairs(
        bookings, ["resource", "resource_id", "class_date"], "schedule_id"
    )
    return pairs.select(
        "resource",
        "resource_id",
        "first_schedule_id",
        "second_schedule_id",
        "class_date",
        "overlap_seconds",
    )


def student_clashes(spark: SparkSession, source: Source) -> DataFrame:
    """Find students who are enrolled in two sessions that overlap."""
    tables = open_tables(spark, source)
    sessions = get_positive_duration_sessions(tables).select(
        "schedule_id", "class_date", "start_time", "end_time"
    )
    enrolments = materialize(get_distinct_enrolments(tables, sessions))
    return find_overlapping_pairs(
        enrolments, ["student_id", "class_date"], "schedule_id"
    ).select(
        "student_id",
        "first_schedule_id",
        "second_schedule_id",
        "class_date",
        "overlap_seconds",
    )


def staffing_gaps(spark: SparkSession, source: Source) -> DataFrame:
    """List active sessions without an active, employed instructor, with the first failed check."""
    tables = open_tables(spark, source)
    staff = (
        tables["camp_users"].where(IS_STAFF).withColumnRenamed("user_id", "staff_id")
    )
    return (
        lookup(get_active_sessions(tables), staff, "staff_id", "left")
        .withColumn("problem", first_matching_label(STAFFING_PROBLEMS))
        .where("problem IS NOT NULL")
        .select("schedule_id", "class_date", "staff_id", "problem")
    )


def room_utilization(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate sessions, booked and occupied time, and distinct students per room and week.

    Overlapping time counts once per session in booked time, but only once in occupied time.
    """
    return _aggregate_weekly_usage(open_tables(spark, source), "room_id")


def staff_workload(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate sessions, booked and occupied time, and distinct students per instructor and week."""
    return _aggregate_weekly_usage(open_tables(spark, source), "staff_id")


def _aggregate_weekly_usage(tables: Tables, resource_key: str) -> DataFrame:
    sessions = (
        get_positive_duration_sessions(tables)
        .where(isnotnull(resource_key))
        .withColumn("week", trunc("class_date", "week"))
        .withColumn("end_time", col("end_time").cast("bigint"))
    )
    weekly_usage = (
        sessions.groupBy(resource_key, "week", "class_date", "start_time")
        .agg(
            count("*").alias("sessions"),
            expr("sum(end_time - start_time) AS booked"),
            F.max("end_time").alias("end_time"),
        )
        .withColumn(
            "covered",
            max_preceding_end([resource_key, "class_date"], "start_time", "end_time"),
        )
        .withColumn(
            "added_time", expr("greatest(end_time - greatest(start_time, covered), 0)")
        )
        .groupBy(resource_key, "week")
        .agg(
            F.sum("sessions").alias("sessions"),
            F.sum("booked").alias("booked_seconds"),
            F.sum("added_time").alias("occupied_seconds"),
        )
    )
    student_counts = (
        lookup(tables["student_schedule"], sessions, "schedule_id")
        .groupBy(resource_key, "week")
        .agg(count_distinct("student_id").alias("students"))
    )
    return weekly_usage.join(student_counts, [resource_key, "week"], "left").fillna(
        0, ["students"]
    )


@scratch_scope()
def schedule_notifications(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Write one numbered notification per changed session, with primary parents as recipients.

    Publishes ``notifications`` and ``notification_recipients`` atomically.
    """
    store = open_store(spark, source, target)
    changed_sessions = (
        store["camp_schedule"]
        .where("updated_date > created_date")
        .selectExpr(
            "schedule_id", "false AS notify_status", "updated_date AS created_date"
        )
    )
    notifications = number_rows(
        changed_sessions, "notification_id", ["created_date", "schedule_id"]
    )
    parents = (
        store["camp_users"]
        .where(f"{IS_STUDENT} AND primary_parent_id IS NOT NULL")
        .selectExpr("user_id AS student_id", "primary_parent_id AS parent_id")
    )
    affected_enrolments = lookup(
        store["student_schedule"], notifications, "schedule_id"
    )
    recipients = lookup(affected_enrolments, parents, "student_id").select(
        "notification_id", "parent_id"
    )
    with store.change() as transaction:
        transaction.replace("notifications", notifications)
        transaction.replace("notification_recipients", recipients.distinct())

    recipient_counts = (
        store["notification_recipients"].groupBy("notification_id").count()
    )
    return (
        store["notifications"]
        .join(recipient_counts, "notification_id", "left")
        .selectExpr(*notifications.columns, "zeroifnull(count) AS recipients")
    )
