"""Camp fee reports. If a student's year has both paid and unpaid rows, it counts as paid."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, expr, greatest, lit, year

from tallyhouse.camp.enrolments import get_active_sessions, get_distinct_enrolments
from tallyhouse.camp.people import IS_PARENT
from tallyhouse.functions.text import normalise_text
from tallyhouse.model.camp import NOT_PAID, PAID
from tallyhouse.operators.joins import lookup
from tallyhouse.sources import Source, Tables, open_tables


def _get_payment_status(tables: Tables) -> DataFrame:
    """Return the ``paid`` flag and earliest unpaid due date per student and camp year string."""
    return (
        tables["student_payments"]
        .groupBy("student_id", normalise_text("camp_year").alias("camp_year"))
        .agg(
            expr(f"bool_or(payment_status_id = {PAID}) AS paid"),
            expr(
                f"min(IF(payment_status_id = {NOT_PAID}, payment_due_date, NULL)) AS due_date"
            ),
        )
    )


def outstanding_payments(
    spark: SparkSession, source: Source, day: date = date(2024, 5, 15)
) -> DataFrame:
    """List unpaid fees with days overdue as of ``day`` and the primary parent to contact."""
    tables = open_tables(spark, source)
    users = tables["camp_users"]
    unpaid = (
        _get_payment_status(tables)
        .where("NOT paid AND due_date IS NOT NULL")
        .withColumn("days_overdue", greatest(datediff(lit(day), "due_date"), lit(0)))
        .drop("paid")
    )
    parents = users.selectExpr(
        "user_id AS student_id", "primary_parent_id AS parent_id"
    )
    phones = users.where(IS_PARENT).selectExpr(
        "user_id AS parent_id", "emergency_phone_number AS parent_phone"
    )
    return lookup(
        lookup(unpaid, parents, "student_id", "left"), phones, "parent_id", "left"
    )


def enrolled_without_payment(spark: SparkSession, source: Source) -> DataFrame:
    """Find students enrolled in a year with no recorded payment, and whether they were billed.

    Payments are matched to a year only if their ``camp_year`` is exactly four digits.
    """
    tables = open_tables(spark, source)
    payment_status = (
        _get_payment_status(tables)
        .where(col("camp_year").rlike(r"\A[0-9]{4}\z"))
        .withColumn("camp_year", col("camp_year").try_cast("int"))
    )
    return (
        get_distinct_enrolments(tables, get_active_sessions(tables))
        .groupBy("student_id", year("class_date").alias("camp_year"))
        .agg(
            count("*").alias("sessions"), F.min("class_date").alias("first_class_date")
        )
        .join(payment_status, ["student_id", "camp_year"], "left")
        .where("paid IS NOT TRUE")
        .selectExpr(
            "student_id",
            "camp_year",
            "sessions",
            "first_class_date",
            "paid IS NOT NULL AS billed",
        )
    )
