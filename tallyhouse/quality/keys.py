"""Uniqueness and foreign key checks for the typed tables, whose files enforce neither."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, lit, rtrim

from tallyhouse.camp.people import IS_PARENT, IS_STAFF, IS_STUDENT
from tallyhouse.functions.labels import all_matching_labels
from tallyhouse.functions.text import normalise_text
from tallyhouse.model import CAMP_MODEL
from tallyhouse.operators.constraints import (
    ParentTable,
    count_references,
    find_orphans,
    find_duplicate_keys,
)
from tallyhouse.operators.joins import lookup, union_all
from tallyhouse.sources import Source, Tables, open_store, open_tables
from tallyhouse.sources.folders import materialize

COMPOSITE_KEYS = {
    "student_schedule": CAMP_MODEL["student_schedule"].key,
    "student_payments": CAMP_MODEL["map_student_payment"].key,
    "student_consents": ("student_id", "consent_kind", "type_id", "start_date"),
}
# Key columns compared ignoring case and trailing spaces. Code columns must match exactly.
FREE_TEXT_COLUMNS = ("camp_year",)

_EMPLOYEES = ParentTable("employees", "employee_id")
_EXPENSES = ParentTable("expenses", "expense_id")
_SESSIONS = ParentTable("camp_schedule", "schedule_id")
_PARENTS = ParentTable("camp_users", "user_id", IS_PARENT)
_STAFF = ParentTable("camp_users", "user_id", IS_STAFF)
_STUDENTS = ParentTable("camp_users", "user_id", IS_STUDENT)

# Per child table, maps each foreign key column to the parent rows it must reference.
FOREIGN_KEYS = {
    "expense_reports": {"employee_id": _EMPLOYEES, "expense_id": _EXPENSES},
    "expense_exceptions": {"expense_id": _EXPENSES},
    "camp_users": {"primary_parent_id": _PARENTS, "secondary_parent_id": _PARENTS},
    "camp_schedule": {"staff_id": _STAFF},
    "student_schedule": {"schedule_id": _SESSIONS, "student_id": _STUDENTS},
    "student_payments": {"student_id": _STUDENTS},
    "student_consents": {"student_id": _STUDENTS},
}


def check_primary_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Find duplicate composite keys in enrolments, payments and consents.

    ``versions`` counts the distinct rows among a key's ``copies``. One version means exact
    duplicates that can be dropped; more means conflicting rows that need manual resolution.
    """
    tables = open_tables(spark, source)

    def find_table_duplicates(name: str) -> DataFrame:
        df = tables[name]
        normalised_columns = {
            column: normalise_text(column)
            for column in COMPOSITE_KEYS[name]
            if column in FREE_TEXT_COLUMNS
        }
        return (
            df.groupBy(df.columns)
            .count()
            .withColumns(normalised_columns)
            .groupBy(*COMPOSITE_KEYS[name])
            .agg(F.sum("count").alias("copies"), count("*").alias("versions"))
            .where("copies > 1")
            .withColumn("table_name", lit(name))
        )

    key_columns = dict.fromkeys(
        column for key in COMPOSITE_KEYS.values() for column in key
    )
    duplicates = union_all(map(find_table_duplicates, COMPOSITE_KEYS))
    return duplicates.select("table_name", *key_columns, "copies", "versions")


def check_schedule_unique(spark: SparkSession, source: Source) -> DataFrame:
    """Find sessions that share a class, date and start time. Null classes count as equal."""
    return find_duplicate_keys(
        open_tables(spark, source)["camp_schedule"],
        CAMP_MODEL["schedule"].unique,
        F.min("schedule_id").alias("first_schedule_id"),
    ).withColumnRenamed("copies", "sessions")


def shared_user_uids(spark: SparkSession, source: Source) -> DataFrame:
    """Find duplicate UIDs among stored camp users, which no declared constraint prevents."""
    users = open_tables(spark, source)["camp_users"]
    return find_duplicate_keys(users, ["uid"], F.min("user_id").alias("first_user_id"))


def shared_email_addresses(spark: SparkSession, source: Source) -> DataFrame:
    """Find employees who share an email address, ignoring case and trailing spaces."""
    employees = open_tables(spark, source)["employees"].withColumn(
        "folded", normalise_text("email_address")
    )
    duplicate_emails = (
        employees.groupBy("folded")
        .agg(
            F.min(rtrim("email_address")).alias("address"),
            count("*").alias("holders"),
            F.min("employee_id").alias("first_employee_id"),
        )
        .where("holders > 1")
    )
    return lookup(
        employees.select("employee_id", "folded"), duplicate_emails, "folded"
    ).drop("folded")


def check_foreign_keys(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Count orphan rows per missing parent id, across the typed tables of both models.

    The orphan rows are published as ``<table>_orphans``, with their ``orphaned_columns``.
    Only distinct foreign key values are joined to the parents; full rows join only the missing ids.
    """
    store = open_store(spark, source, target)
    missing_parents = materialize(_find_missing_parents(store))
    with store.change() as draft:
        for child in FOREIGN_KEYS:
            missing_for_child = missing_parents.where(col("table_name") == child)
            draft.replace(
                f"{child}_orphans",
                _find_orphan_rows(store[child], FOREIGN_KEYS[child], missing_for_child),
            )
    return missing_parents


def _find_missing_parents(tables: Tables) -> DataFrame:
    """Check all foreign keys in one aggregation and join, tagging each with its parent ``kind``."""
    parent_tables = list(
        dict.fromkeys(
            parent for keys in FOREIGN_KEYS.values() for parent in keys.values()
        )
    )
    parent_ids = union_all(
        parent.keys(tables).toDF("missing_id").withColumn("kind", lit(parent_index))
        for parent_index, parent in enumerate(parent_tables)
    )
    reference_columns = ["table_name", "column_name", "missing_id"]
    references = union_all(
        tables[child]
        .select(lit(child), lit(column), column, lit(parent_tables.index(parent)))
        .toDF(*reference_columns, "kind")
        for child, keys in FOREIGN_KEYS.items()
        for column, parent in keys.items()
    )
    return (
        references.where("missing_id IS NOT NULL")
        .groupBy(*reference_columns, "kind")
        .agg(count("*").alias("child_rows"))
        .join(parent_ids, ["kind", "missing_id"], "left_anti")
        .select(*reference_columns, "child_rows")
    )


def _find_orphan_rows(
    df: DataFrame, columns: Iterable[str], missing_parents: DataFrame
) -> DataFrame:
    flags = {column: f"{column}_is_orphan" for column in columns}
    for column, flag in flags.items():
        missing_ids = missing_parents.where(col("column_name") == column).select(
            "missing_id", lit(True)
        )
        df = lookup(df, missing_ids.toDF(column, flag), column, "left")
    orphans = df.where(" OR ".join(flags.values()))
    return orphans.withColumn("orphaned_columns", all_matching_labels(flags)).drop(
        *flags.values()
    )


def reports_without_active_claimant(spark: SparkSession, source: Source) -> DataFrame:
    """List the reports that reference an unknown or inactive employee."""
    tables = open_tables(spark, source)
    active_ids = ParentTable("employees", "employee_id", where="is_active_flag").keys(
        tables
    )
    return find_orphans(tables["expense_reports"], "employee_id", active_ids).select(
        "report_id", "employee_id", "creation_date", "paid_date"
    )


def check_delete_restrict(spark: SparkSession, source: Source) -> DataFrame:
    """Find inactive camp users that cannot be deleted because other rows reference them."""
    tables = open_tables(spark, source)
    users = tables["camp_users"]
    parent_ids_sql = (
        "explode(array_distinct(array(primary_parent_id, secondary_parent_id)))"
    )
    references = {
        "children": users.selectExpr(parent_ids_sql),
        "sessions": tables["camp_schedule"].select("staff_id"),
        "enrolments": tables["student_schedule"].select("student_id"),
        "payments": tables["student_payments"].select("student_id"),
        "consents": tables["student_consents"].select("student_id"),
    }
    inactive_ids = users.where("NOT is_active").select("user_id")
    return count_references(inactive_ids, "user_id", **references).where(
        greatest(*references) > 0
    )
