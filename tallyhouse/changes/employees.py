"""Batch changes to the employee table, whose two guards reject budget updates and row deletes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, isnotnull, lit

from tallyhouse.changes import statements
from tallyhouse.changes.checked import validated_transaction
from tallyhouse.changes.ledger import next_id, filter_new_rows
from tallyhouse.model.expense import EMPLOYEE
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.mutations import update
from tallyhouse.operators.ordering import number_rows
from tallyhouse.sources import Draft, Source, open_store, open_tables
from tallyhouse.sources.folders import materialize, scratch_scope

# Maps each applied insert to its assigned employee ID, which makes appends idempotent.
ISSUED_IDS_TABLE = "issued_employee_ids"


def append_partial_employees(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Insert employees from statements with partial column lists, and return the inserted rows.

    Omitted columns default to null, so statements that omit a required column are rejected.
    Accepted rows get consecutive IDs starting after the highest stored ID.
    """
    store = open_store(spark, source, target)
    changes = store["employee_changes"]
    inserts = statements.filter_accepted_changes(changes, "insert").select(
        "change_id", "issued_at", *statements.VALUE_COLUMNS
    )
    inserted = number_rows(
        filter_new_rows(inserts, store, ISSUED_IDS_TABLE, ["change_id"]),
        "employee_id",
        order=["issued_at", "change_id"],
        start=next_id(store, "employees", "employee_id"),
    ).drop("issued_at")
    with validated_transaction(store) as draft:
        draft.append("employees", inserted.select(EMPLOYEE.columns))
        draft.append(ISSUED_IDS_TABLE, inserted.select("change_id", "employee_id"))
        statements.record_rejections(draft, statements.refusals(changes, "insert"))
    return inserted


@scratch_scope()
def guarded_employee_update(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Apply valid update statements and return the updated employee table.

    Statements that set the budget (even to its current value) or violate a declared constraint
    are rejected and recorded. Each column takes its latest accepted assignment.
    """
    store = open_store(spark, source, target)
    with validated_transaction(store) as draft:
        update_employees(draft)
    return store["employees"]


def update_employees(draft: Draft) -> None:
    """Stage accepted updates and record rejected ones in a validated transaction."""
    employees = draft["employees"]
    changes = draft["employee_changes"]
    updates = statements.filter_accepted_changes(changes, "update")
    latest_assignments = materialize(
        statements.get_latest_assignments(statements.assignments(updates))
    )
    draft.replace(
        "employees", statements.apply_assignments(employees, latest_assignments)
    )
    statements.record_initial_cost_centers(draft, employees, latest_assignments)
    statements.record_rejections(draft, statements.refusals(changes, "update"))


def guarded_employee_delete(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Reject every delete statement that matches an employee, and report the reason.

    References from reports take precedence over the delete guard as the reason. Statements that
    match no rows succeed. The employee table is never modified.
    """
    store = open_store(spark, source, target)
    outcomes = materialize(
        statements.evaluate_deletes(store["employee_changes"], store)
    )
    with validated_transaction(store) as draft:
        statements.record_rejections(
            draft, statements.build_delete_rejections(outcomes.where("matched > 0"))
        )
    return outcomes


def preview_employee_deletes(spark: SparkSession, source: Source) -> DataFrame:
    """Return the stored rows that each delete statement would remove, ignoring guards."""
    tables = open_tables(spark, source)
    targets = statements.get_delete_targets(tables["employee_changes"])
    return lookup(targets, tables["employees"], "employee_id")


def deactivate_instead_of_delete(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Apply delete requests as soft deletes by clearing the active flag, as the guard recommends.

    Returns the updated table with ``deactivated_at`` set to the earliest request time for
    previously active employees. These timestamps are also appended to ``employee_deactivations``.
    """
    store = open_store(spark, source, target)
    delete_requests = (
        statements.filter_changes_by_kind(store["employee_changes"], "delete")
        .groupBy("employee_id")
        .agg(F.min("issued_at").alias("deactivated_at"))
    )
    employees_with_requests = (
        store["employees"]
        .join(delete_requests, "employee_id", "left")
        .withColumn("deactivated_at", expr("IF(is_active_flag, deactivated_at, NULL)"))
    )
    should_deactivate = isnotnull("deactivated_at")
    result = materialize(
        update(
            employees_with_requests,
            should_deactivate,
            {"is_active_flag": lit(False)},
            EMPLOYEE.protected,
        )
    )
    deactivations = result.where(should_deactivate).select(
        "employee_id", "deactivated_at"
    )
    with validated_transaction(store) as draft:
        draft.replace("employees", result.select(EMPLOYEE.columns))
        draft.append("employee_deactivations", deactivations)
    return result
