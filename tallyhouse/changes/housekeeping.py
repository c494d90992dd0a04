"""Routine data cleanup jobs that need no input other than the stored tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from tallyhouse.changes.checked import validated_transaction
from tallyhouse.changes.guarded import delete_rows
from tallyhouse.expenses.exceptions import detect_claim_exceptions
from tallyhouse.functions.text import normalise_text
from tallyhouse.model import CAMP_MODEL
from tallyhouse.model.expense import EMPLOYEE
from tallyhouse.operators.mutations import delete, update
from tallyhouse.plans.arrange import ensure_layouts
from tallyhouse.sources import Source, open_store
from tallyhouse.sources.folders import materialize
from tallyhouse.sources.layouts import IdRanges
from tallyhouse.sources.reads import read_keys


def record_detected_exceptions(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Append an exception for each policy violation on expenses with no recorded exceptions.

    Returns the appended rows. The job is idempotent: a rerun appends nothing.
    """
    store = open_store(spark, source, target)
    unrecorded = detect_claim_exceptions(spark, store).where("NOT on_record")
    exceptions = materialize(
        unrecorded.selectExpr(
            "rule AS exception_code",
            "'Found by the policy check' AS exception_message",
            "'unrated' AS severity_level",
            "expense_id",
        ).distinct()
    )
    with validated_transaction(store) as draft:
        draft.append("expense_exceptions", exceptions)
    return exceptions


def retract_exceptions(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    width: int = IdRanges.width,
) -> DataFrame:
    """Delete the exceptions of soft-deleted expenses, and return the deleted rows.

    Exceptions are partitioned into ranges of ``width`` expense ids, so only the affected
    partitions are read and rewritten. Deleted rows are archived in ``retracted_exceptions``.
    """
    table_name = "expense_exceptions"
    layout = IdRanges("expense_id", width)
    store = ensure_layouts(open_store(spark, source, target), expense_exceptions=layout)
    soft_deleted_ids = store["expenses"].where("is_deleted_flag").select("expense_id")
    deleted = materialize(read_keys(store, table_name, soft_deleted_ids))
    with validated_transaction(store) as draft:
        draft.remove(table_name, deleted.select("expense_id").distinct())
        draft.append("retracted_exceptions", deleted)
    return deleted


def normalise_email_addresses(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Normalise the email addresses of active employees, and return the updated table."""
    store = open_store(spark, source, target)
    assignments = {"email_address": normalise_text("email_address")}
    employees = update(
        store["employees"], col("is_active_flag"), assignments, EMPLOYEE.protected
    )
    with validated_transaction(store) as draft:
        draft.replace("employees", employees)
    return store["employees"]


def delete_reversed_consents(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Delete consents that end before they start, and return the updated table.

    These consents have an empty date range. Deleted rows are archived in ``deleted_consents``.
    """
    store = open_store(spark, source, target)
    consents = store["student_consents"]
    is_reversed = expr("end_date < start_date")
    with store.change() as draft:
        if CAMP_MODEL in store.models:
            for consent_type in ("permission", "release"):
                condition = f"{consent_type}_end_date < {consent_type}_start_date"
                delete_rows(draft, CAMP_MODEL, f"map_student_{consent_type}", condition)
        else:
            draft.replace("student_consents", delete(consents, is_reversed))
        draft.append("deleted_consents", consents.where(is_reversed))
    return store["student_consents"]
