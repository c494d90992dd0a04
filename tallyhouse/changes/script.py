"""Run a list of update and delete statements on a loaded model, each in its own transaction."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from tallyhouse.changes.guarded import delete_rows, get_matching_rows, update_rows
from tallyhouse.errors import ChangeRefused, ConstraintViolation, RowsInUse
from tallyhouse.functions.patterns import rewrite_sql_for_collation
from tallyhouse.model import EXPENSE_MODEL, Model, resolve
from tallyhouse.plans.load import load_if_missing, require_model
from tallyhouse.sources import Draft, Source, Store, open_store
from tallyhouse.sources.folders import scratch_scope
from tallyhouse.sources.tables import literal_table

# One row per processed statement, including the reason if it was rejected.
STATEMENT_LOG_TABLE = "statement_log"
_LOG_SCHEMA = (
    "statement int, matched bigint, outcome string, rows_after bigint, reason string"
)

OUTCOME_BY_ERROR = {
    ConstraintViolation: "refused_value",
    RowsInUse: "refused_reference",
    ChangeRefused: "refused_guard",
}


@dataclass(frozen=True)
class Statement:
    """An update of the rows matching a SQL condition, or a delete if ``assignments`` is None."""

    number: int
    table: str
    where: str
    assignments: Mapping[str, str] | None = None

    def apply(self, draft: Draft) -> None:
        model, table = resolve(self.table)
        require_model(draft.store, model)
        if self.assignments is None:
            delete_rows(draft, model, table.name, self.where)
        else:
            value_exprs = {
                column: expr(rewrite_sql_for_collation(sql))
                for column, sql in self.assignments.items()
            }
            update_rows(draft, model, table.name, self.where, value_exprs)


_HAS_NO_REPORTS = "employee_id IN (SELECT employee_id FROM employee EXCEPT SELECT employee_id FROM report)"
_IS_PURGEABLE = """expense_id IN (
    SELECT expense_id FROM expense WHERE is_deleted_flag EXCEPT SELECT expense_id FROM report)"""

YEAR_END_CLEANUP = (
    Statement(
        1,
        "employee",
        "is_active_flag",
        {"employee_given_budget": "employee_given_budget * 2"},
    ),
    Statement(2, "employee", "NOT is_active_flag"),
    Statement(3, "employee", _HAS_NO_REPORTS),
    Statement(4, "employee", _HAS_NO_REPORTS, {"is_active_flag": "false"}),
    Statement(
        5,
        "employee",
        "NOT is_active_flag",
        {"email_address": "'former.' || email_address"},
    ),
    Statement(6, "expense", "is_deleted_flag"),
    Statement(7, "exception", _IS_PURGEABLE),
    Statement(8, "expense", _IS_PURGEABLE),
)


def change_loaded_model(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    load_time: datetime | None = None,
    model: Model = EXPENSE_MODEL,
    statements: Sequence[Statement] = YEAR_END_CLEANUP,
) -> DataFrame:
    """Run statements on a model, loading it into the target if missing, and return their outcomes.

    A statement is rejected if it violates a constraint, deletes a referenced row or fails a guard;
    later statements still run. Each outcome is committed to ``statement_log`` together with the
    statement's changes, so a resumed run skips statement numbers that are already logged.
    """
    store = load_if_missing(open_store(spark, source, target), model, load_time)
    is_requested = col("statement").isin([statement.number for statement in statements])
    processed = (
        {row[0] for row in store[STATEMENT_LOG_TABLE].where(is_requested).collect()}
        if STATEMENT_LOG_TABLE in store
        else ()
    )
    for statement in statements:
        if statement.number not in processed:
            _execute_and_log_statement(store, statement)
    log = (
        store[STATEMENT_LOG_TABLE]
        if STATEMENT_LOG_TABLE in store
        else literal_table(spark, [], _LOG_SCHEMA)
    )
    return log.where(is_requested).drop("reason")


@scratch_scope()
def _execute_and_log_statement(store: Store, statement: Statement) -> None:
    model, table = resolve(statement.table)
    matched_count = get_matching_rows(store, model, table.name, statement.where).count()

    def log_outcome(draft: Draft, outcome: str, reason: str | None = None) -> None:
        entry = (
            statement.number,
            matched_count,
            outcome,
            draft[table.name].count(),
            reason,
        )
        draft.append(
            STATEMENT_LOG_TABLE, literal_table(store.spark, [entry], _LOG_SCHEMA)
        )

    try:
        with store.change() as draft:
            statement.apply(draft)
            log_outcome(draft, "applied")
    except tuple(OUTCOME_BY_ERROR) as error:
        with store.change() as draft:
            log_outcome(draft, OUTCOME_BY_ERROR[type(error)], str(error))
