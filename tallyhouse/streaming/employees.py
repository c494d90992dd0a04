"""Apply a stream of change statements to the employees table."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.changes import statements
from tallyhouse.changes.ledger import get_existing_rows
from tallyhouse.operators.joins import lookup
from tallyhouse.sources import Draft, Store, Tables
from tallyhouse.sources.folders import materialize
from tallyhouse.sources.layouts import IdRanges
from tallyhouse.streaming.increments import follow

# The latest assignment and its timestamp for each updated employee and column.
ASSIGNMENTS_TABLE = "employee_assignments"
_KEY = ["employee_id"]
_EMPLOYEE_LAYOUT = IdRanges("employee_id")


def apply_employee_changes(
    streams: Tables, store: Store, interval: str | None = None
) -> StreamingQuery:
    """Update ``employees``, enforcing the budget and delete guards and logging rejections.

    A statement may arrive late but must not be split across micro-batches. Each column is
    last-write-wins by issue time. Inserts are left to the batch job, which assigns ids in order.
    """

    def process_batch(batch: DataFrame, draft: Draft) -> None:
        draft.append(
            statements.REJECTED_STATEMENTS_TABLE, _find_rejected_changes(batch, store)
        )
        latest_assignments = materialize(_merge_assignments(batch, store))
        employees = get_existing_rows(store, "employees", latest_assignments, _KEY)
        draft.upsert(ASSIGNMENTS_TABLE, latest_assignments, _KEY, _EMPLOYEE_LAYOUT)
        statements.record_initial_cost_centers(draft, employees, latest_assignments)
        updated = statements.apply_assignments(employees, latest_assignments)
        draft.upsert("employees", updated, _KEY, _EMPLOYEE_LAYOUT)

    changes = streams["employee_changes"].where("change_kind != 'insert'")
    return follow(changes, store, "apply_employee_changes", process_batch, interval)


def _find_rejected_changes(changes: DataFrame, store: Store) -> DataFrame:
    deletes = statements.get_delete_targets(changes)
    existing = get_existing_rows(
        store, "employees", deletes.select(_KEY).distinct(), _KEY
    )
    matched = (
        lookup(deletes, existing, _KEY, "left_semi").select("statement_id").distinct()
    )
    return statements.refusals(changes, "update").union(
        statements.build_delete_rejections(matched)
    )


def _merge_assignments(changes: DataFrame, store: Store) -> DataFrame:
    """Merge new and stored assignments for the employees referenced in ``changes``."""
    updates = statements.filter_accepted_changes(changes, "update").where(
        "employee_id IS NOT NULL"
    )
    assignments = statements.assignments(updates)
    if ASSIGNMENTS_TABLE in store:
        keys = changes.select(_KEY).distinct()
        assignments = assignments.unionByName(
            get_existing_rows(store, ASSIGNMENTS_TABLE, keys, _KEY)
        )
    return statements.get_latest_assignments(assignments)


def updated_employees(store: Store) -> DataFrame:
    """Return the current employees, each with its count of accepted ``updates``."""
    counts = store[ASSIGNMENTS_TABLE].select("employee_id", "updates")
    return store["employees"].join(counts, _KEY, "left").fillna(0, ["updates"])
