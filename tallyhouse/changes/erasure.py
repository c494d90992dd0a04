"""Erase former students' records while preserving referential integrity."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import greatest, lit

from tallyhouse.camp.people import IS_STAFF, IS_STUDENT
from tallyhouse.changes.archive import list_archive_tables
from tallyhouse.changes.checked import validated_transaction
from tallyhouse.errors import ConstraintViolation
from tallyhouse.functions.labels import first_matching_label
from tallyhouse.model import CAMP_MODEL
from tallyhouse.operators.constraints import count_references
from tallyhouse.operators.joins import lookup, union_all
from tallyhouse.sources import Draft, Source, Tables, open_store
from tallyhouse.sources.folders import materialize

# Audit tables for erased user IDs and for retained inactive students with their retention reason.
ERASED_USERS_TABLE = "erased_users"
RETAINED_STUDENTS_TABLE = "retained_students"

# Child tables that a student's erasure cascades to, keyed by record type.
STUDENT_CHILD_TABLES = {
    "enrolments": "student_schedule",
    "payments": "student_payments",
    "consents": "student_consents",
}
RETENTION_RULES = {"named_as_parent": "children > 0", "named_as_staff": "sessions > 0"}

# Map each table with per-user records to the column that identifies their owner, for the input
# tables and the loaded camp model respectively.
_OWNER_COLUMNS = {
    "camp_users": "user_id",
    **dict.fromkeys(STUDENT_CHILD_TABLES.values(), "student_id"),
}
_MODEL_OWNER_COLUMNS = {
    "user": "user_id",
    **{
        table.name: field.name
        for parent_table in ("user", "student")
        for table, field in CAMP_MODEL.referrers(parent_table)
    },
}


def erase_former_students(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Erase inactive students and their enrolments, payments and consents; return erased users.

    Students still referenced as a parent or as session staff are retained. Parents of erased
    students are also erased if they are neither students nor staff and have no remaining
    references. All tables are committed atomically, after checking that no row references an
    erased user. If the target has a loaded camp model, erasure applies to it and its archives.
    """
    with validated_transaction(
        open_store(spark, source, target), erasing=True
    ) as draft:
        return stage_erasure(draft)


def stage_erasure(draft: Draft) -> DataFrame:
    """Stage the erasure in a transaction opened with ``erasing``, and return the erased users."""
    erased, retained = _split_erased_and_retained(draft)
    owner_columns = (
        _MODEL_OWNER_COLUMNS if CAMP_MODEL in draft.store.models else _OWNER_COLUMNS
    )
    for table, column in owner_columns.items():
        erased_ids = erased.select("user_id").toDF(column)
        for name in (table, *list_archive_tables(draft, table)):
            draft.replace(name, lookup(draft[name], erased_ids, column, "left_anti"))
    draft.append(ERASED_USERS_TABLE, erased)
    draft.replace(RETAINED_STUDENTS_TABLE, retained)

    references = _get_user_references(draft["camp_users"], draft).values()
    referenced_ids = union_all(ids.toDF("user_id") for ids in references)
    if row := lookup(referenced_ids, erased, "user_id", "left_semi").first():
        raise ConstraintViolation(
            f"A remaining row refers to the erased user {row.user_id}"
        )
    return erased


def _split_erased_and_retained(tables: Tables) -> tuple[DataFrame, DataFrame]:
    """Return the users to erase, with child row counts, and the inactive students to retain."""
    users = materialize(
        tables["camp_users"].selectExpr(
            "user_id",
            "primary_parent_id",
            "secondary_parent_id",
            f"{IS_STUDENT} AND NOT is_active AS is_former",
            f"NOT ({IS_STUDENT} OR {IS_STAFF}) AS is_only_parent",
        )
    )
    former_students = count_references(
        users.where("is_former"), "user_id", **_get_user_references(users, tables)
    )
    former_students = materialize(
        former_students.withColumn("reason", first_matching_label(RETENTION_RULES))
    )
    students_to_erase = former_students.where("reason IS NULL")

    parent_ids = _get_parent_ids(students_to_erase).distinct()
    candidate_parents = users.where("is_only_parent").join(
        parent_ids, "user_id", "left_semi"
    )
    remaining_users = users.join(students_to_erase, "user_id", "left_anti")
    parents = count_references(
        candidate_parents, "user_id", **_get_user_references(remaining_users, tables)
    )
    parents = parents.where(
        greatest("children", "sessions", *STUDENT_CHILD_TABLES) == 0
    )

    users_by_kind = {"student": students_to_erase, "parent": parents}
    erased = union_all(
        df.withColumn("kind", lit(kind)) for kind, df in users_by_kind.items()
    )
    retained = former_students.where("reason IS NOT NULL").select("user_id", "reason")
    return (
        materialize(erased.select("user_id", "kind", *STUDENT_CHILD_TABLES)),
        retained,
    )


def _get_parent_ids(users: DataFrame) -> DataFrame:
    parent_ids_expr = "array_compact(array(primary_parent_id, secondary_parent_id))"
    return users.selectExpr(f"explode({parent_ids_expr}) AS user_id")


def _get_user_references(users: DataFrame, tables: Tables) -> dict[str, DataFrame]:
    return {
        "children": _get_parent_ids(users),
        "sessions": tables["camp_schedule"].select("staff_id"),
        **{
            record_type: tables[name].select("student_id")
            for record_type, name in STUDENT_CHILD_TABLES.items()
        },
    }
