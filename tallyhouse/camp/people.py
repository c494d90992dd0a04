"""Camp user roles and subtypes, emergency contacts and households."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_if,
    nullif,
    regexp_replace,
    struct,
)

from tallyhouse.functions.text import full_name
from tallyhouse.model.camp import ADMINISTRATOR, INSTRUCTOR, PARENT, STUDENT, WORK_CREW
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.joins import HotKeys, lookup
from tallyhouse.sources import Source, open_tables
from tallyhouse.sources.folders import materialize

# A subtype record exists if its required column is not null. A user can have several subtypes.
IS_STUDENT = "date_of_birth IS NOT NULL"
IS_PARENT = "emergency_phone_number IS NOT NULL"
IS_STAFF = "start_date IS NOT NULL"

SUBTYPES = {
    "student": (IS_STUDENT, [STUDENT]),
    "parent": (IS_PARENT, [PARENT]),
    "staff": (IS_STAFF, [ADMINISTRATOR, INSTRUCTOR, WORK_CREW]),
}


def build_role_condition(*role_ids: int) -> str:
    """Build a null-safe SQL condition that checks whether a user has any of the given roles."""
    return f"(arrays_overlap(role_ids, array({', '.join(map(str, role_ids))})) IS TRUE)"


def role_subtype_mismatches(spark: SparkSession, source: Source) -> DataFrame:
    """Find users whose roles do not match their student, parent or staff record."""
    subtype_checks = ", ".join(
        f"('{subtype}' AS subtype, {has_record} AS has_record, {build_role_condition(*role_ids)} AS has_role)"
        for subtype, (has_record, role_ids) in SUBTYPES.items()
    )
    return (
        open_tables(spark, source)["camp_users"]
        .selectExpr("user_id", f"inline(array({subtype_checks}))")
        .where("has_record != has_role")
        .selectExpr(
            "user_id",
            "subtype",
            "IF(has_role, 'role_without_record', 'record_without_role') AS problem",
        )
    )


def emergency_contacts(spark: SparkSession, source: Source) -> DataFrame:
    """List each student's first and second emergency contacts, with digits-only phone numbers.

    Parents without an emergency number are skipped. A parent who is both primary and secondary
    is listed once.
    """
    users = open_tables(spark, source)["camp_users"]
    phone = regexp_replace("emergency_phone_number", "[^0-9]", "")
    contacts = users.where(IS_PARENT).select(
        "user_id", struct(full_name().alias("name"), phone.alias("phone"))
    )
    students = users.where(IS_STUDENT).select(
        col("user_id").alias("student_id"),
        full_name().alias("student_name"),
        "primary_parent_id",
        nullif("secondary_parent_id", "primary_parent_id").alias("secondary_parent_id"),
    )
    for parent in ("primary_parent", "secondary_parent"):
        students = lookup(
            students, contacts.toDF(f"{parent}_id", parent), f"{parent}_id", "left"
        )
    return students.withColumn(
        "calls", array_compact(array("primary_parent", "secondary_parent"))
    ).selectExpr(
        "student_id",
        "student_name",
        "get(calls, 0).name AS first_contact",
        "get(calls, 0).phone AS first_phone",
        "get(calls, 1).name AS second_contact",
        "get(calls, 1).phone AS second_phone",
    )


def camp_households(spark: SparkSession, source: Source) -> DataFrame:
    """Group users into households using the connected components of the student-parent graph."""
    users = open_tables(spark, source)["camp_users"]
    parent_edges = users.where(IS_STUDENT).selectExpr(
        "user_id AS a",
        "explode(array_compact(array(primary_parent_id, secondary_parent_id))) AS b",
    )
    valid_edges = HotKeys(parent_edges, "b", "a").lookup(
        users.selectExpr("user_id AS b"), "left_semi"
    )
    components = connected_components(materialize(valid_edges)).toDF(
        "user_id", "component"
    )
    members = materialize(
        users.join(components, "user_id", "left")
        .where(f"{IS_STUDENT} OR component IS NOT NULL")
        .selectExpr(
            "user_id",
            "coalesce(component, user_id) AS household_id",
            f"{IS_STUDENT} AS is_student",
        )
    )
    household_sizes = members.groupBy("household_id").agg(
        count("*").alias("members"), count_if("is_student").alias("students")
    )
    members_with_sizes = HotKeys(members, "household_id", "user_id").lookup(
        household_sizes
    )
    return members_with_sizes.select("user_id", *household_sizes.columns)
