"""Views over a loaded camp model.

Views filtered by the table functions use plain joins, so key filters are pushed down to every scan.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, sort_array

from tallyhouse.functions.text import normalise_text, full_name
from tallyhouse.model.camp import NOT_PAID, PAID
from tallyhouse.operators.joins import lookup, union_all
from tallyhouse.sources import Tables


def _get_user_names(camp: Tables, id_column: str, name_column: str) -> DataFrame:
    return camp["user"].select("user_id", full_name()).toDF(id_column, name_column)


def camp_timetable(camp: Tables) -> DataFrame:
    """Return each session with its class, room, building, instructor and student count."""
    student_counts = (
        camp["student_schedule"]
        .groupBy("schedule_id")
        .agg(count("*").alias("students"))
    )
    return (
        _get_sessions_with_names(camp)
        .join(student_counts, "schedule_id", "left")
        .fillna(0, ["students"])
    )


def _get_sessions_with_names(camp: Tables) -> DataFrame:
    rooms = lookup(camp["room"], camp["building"], "building_id", "left")
    dimensions = {
        "class_id": camp["class"].select("class_id", "class_name"),
        "room_id": rooms.select("room_id", "room_name", "building_name"),
        "staff_id": _get_user_names(camp, "staff_id", "instructor"),
    }
    sessions = camp["schedule"].drop("created_date", "updated_date")
    for join_key, dimension in dimensions.items():
        sessions = lookup(sessions, dimension, join_key, "left")
    return sessions


def camp_students(camp: Tables) -> DataFrame:
    """Return each student with their date of birth and primary parent's name and phone number."""
    parents = camp["parent"].join(
        _get_user_names(camp, "parent_id", "parent_name"), "parent_id"
    )
    students = (
        camp["student"]
        .join(_get_user_names(camp, "student_id", "student_name"), "student_id")
        .selectExpr(
            "student_id",
            "student_name",
            "date_of_birth",
            "primary_parent_id AS parent_id",
        )
    )
    contacts = parents.select("parent_id", "parent_name", "emergency_phone_number")
    return students.join(contacts, "parent_id").select(
        *students.columns, *contacts.columns[1:]
    )


def camp_enrolments(camp: Tables) -> DataFrame:
    """Return enrolments in active sessions, with each session's date and times."""
    sessions = camp["schedule"].where("is_active")
    return (
        camp["student_schedule"]
        .join(sessions, "schedule_id")
        .select(
            "student_id",
            "schedule_id",
            "class_id",
            "room_id",
            "class_date",
            "start_time",
            "end_time",
        )
    )


def student_timetables(camp: Tables) -> DataFrame:
    """Return enrolments in active sessions, with session details and an emergency phone number."""
    sessions = _get_sessions_with_names(camp).where("is_active")
    enrolments = lookup(camp["student_schedule"], sessions, "schedule_id")
    return lookup(enrolments, camp_students(camp), "student_id").select(
        "student_id",
        "schedule_id",
        "student_name",
        "class_date",
        "start_time",
        "end_time",
        "class_name",
        "room_name",
        "building_name",
        "instructor",
        "emergency_phone_number",
    )


def camp_unpaid_fees(camp: Tables) -> DataFrame:
    """Return each student and camp year that was billed but has no row marked as paid."""
    return (
        camp["map_student_payment"]
        .where(col("payment_status_id").isin(PAID, NOT_PAID))
        .groupBy("student_id", normalise_text("camp_year").alias("camp_year"))
        .agg(
            F.min("payment_due_date").alias("due_date"),
            F.min("payment_status_id").alias("best"),
        )
        .where(col("best") == NOT_PAID)
        .drop("best")
    )


def camp_consents(camp: Tables) -> DataFrame:
    """Return all permissions and medical releases with their type names and validity periods."""

    def get_consent_periods(kind: str) -> DataFrame:
        consents = lookup(
            camp[f"map_student_{kind}"], camp[f"{kind}_type"], f"{kind}_type_id"
        )
        return consents.selectExpr(
            "student_id",
            f"'{kind}' AS consent_kind",
            f"{kind}_type AS consent_type",
            f"{kind}_start_date AS start_date",
            f"{kind}_end_date AS end_date",
        )

    return union_all(
        [get_consent_periods("permission"), get_consent_periods("release")]
    )


def camp_access(camp: Tables) -> DataFrame:
    """Return the objects each active user can access, with the active roles that grant access."""
    grants = (
        camp["role_authorization"]
        .where("is_active")
        .join(camp["roles"].where("is_active"), "role_id", "left_semi")
        .select("role_id", normalise_text("object_name").alias("object_name"))
    )
    user_roles = camp["map_user_role"].select("user_id", "role_id").distinct()
    active_user_roles = user_roles.join(
        camp["user"].where("is_active"), "user_id", "left_semi"
    )
    return (
        lookup(active_user_roles, grants, "role_id")
        .groupBy("user_id", "object_name")
        .agg(sort_array(collect_set("role_id")).alias("role_ids"))
    )


VIEWS = (
    camp_timetable,
    camp_students,
    camp_enrolments,
    camp_unpaid_fees,
    camp_consents,
    camp_access,
)
