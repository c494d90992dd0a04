"""Batch changes to the expense table. Each job commits its tables atomically."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from tallyhouse.changes.checked import validated_transaction
from tallyhouse.changes.feed import (
    VALUE_COLUMNS,
    convert_records,
    get_expenses_with_versions,
    quarantine_invalid,
    record_versions,
    upsert_corrections,
    valid,
    get_latest_corrections,
)
from tallyhouse.changes.ledger import (
    append_new_rows,
    next_id,
    retire_ids,
    get_existing_rows,
    filter_new_rows,
)
from tallyhouse.model.expense import EXPENSE
from tallyhouse.operators.constraints import (
    count_references,
    declared_checks,
    declared_keys,
    enforce_constraints,
    find_orphans,
)
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.ordering import number_rows
from tallyhouse.sources import Draft, Source, Store, open_store
from tallyhouse.sources.folders import materialize, scratch_scope
from tallyhouse.sources.store import upsert_rows

# Maps each appended feed record to its assigned expense ID, which makes appends idempotent.
ISSUED_IDS_TABLE = "issued_expense_ids"
DISCARDED_BATCHES_TABLE = "discarded_batches"


def _assign_expense_ids(records: DataFrame, store: Store) -> DataFrame:
    """Assign the next consecutive IDs to valid new expenses that have not been issued one."""
    new_expenses = (
        valid(records)
        .where("expense_id IS NULL")
        .select("feed_id", "sent_at", *VALUE_COLUMNS)
    )
    return number_rows(
        filter_new_rows(new_expenses, store, ISSUED_IDS_TABLE, ["feed_id"]),
        "expense_id",
        order=["sent_at", "feed_id"],
        start=next_id(store, "expenses", "expense_id"),
    ).drop("sent_at")


def append_new_expenses(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Append the feed's valid new expenses with consecutive IDs, and return the appended rows.

    Invalid records are quarantined and do not consume an ID.
    """
    store = open_store(spark, source, target)
    feed = store["expense_feed"].where("expense_id IS NULL")
    records = materialize(convert_records(feed.distinct()))
    appended = _assign_expense_ids(records, store)
    with validated_transaction(store) as draft:
        draft.append("expenses", appended.select(EXPENSE.columns))
        draft.append(ISSUED_IDS_TABLE, appended.select("feed_id", "expense_id"))
        quarantine_invalid(draft, records)
    return appended


@scratch_scope()
def merge_expense_corrections(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Upsert the latest valid correction for each expense, and return the merged table.

    Corrections for unknown expenses are inserted. Invalid corrections are quarantined.
    """
    store = open_store(spark, source, target)
    with validated_transaction(store) as draft:
        merge_corrections(draft)
    return get_expenses_with_versions(store).drop("sent_at")


def merge_corrections(draft: Draft) -> None:
    """Upsert the latest corrections and quarantine invalid ones in a validated transaction."""
    feed = draft["expense_feed"].where("expense_id IS NOT NULL")
    records = materialize(convert_records(feed.distinct()))
    upsert_corrections(draft, materialize(get_latest_corrections(records, draft)))
    quarantine_invalid(draft, records)


def _upsert_expenses(expenses: DataFrame, updates: DataFrame) -> DataFrame:
    return upsert_rows(expenses, updates.select(EXPENSE.columns), ["expense_id"])


@scratch_scope()
def apply_batches_atomic(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Apply each feed batch atomically, and return the resulting expense table.

    A batch is discarded if it contains an invalid record or a correction for an unknown expense.
    Its violations are recorded in ``discarded_batches``, and later runs skip it. The new table is
    committed only after its staged files pass validation.
    """
    store = open_store(spark, source, target)
    existing_expenses = store["expenses"]
    feed = store["expense_feed"]
    if DISCARDED_BATCHES_TABLE in store:
        feed = lookup(
            feed,
            store[DISCARDED_BATCHES_TABLE].select("batch_id").distinct(),
            "batch_id",
            "left_anti",
        )
    records = materialize(convert_records(feed.distinct()))
    orphans = find_orphans(
        records, "expense_id", existing_expenses.select("expense_id")
    )
    violations = materialize(
        records.where("reason IS NOT NULL")
        .unionByName(orphans.withColumn("reason", lit("expense_id unknown")))
        .select("batch_id", "feed_id", "reason")
    )
    accepted_records = lookup(
        records, violations.select("batch_id").distinct(), "batch_id", "left_anti"
    )
    corrections = materialize(get_latest_corrections(accepted_records, store))
    inserts = _assign_expense_ids(accepted_records, store)
    changed_rows = corrections.select(EXPENSE.columns).union(
        inserts.select(EXPENSE.columns)
    )

    with validated_transaction(store) as draft:
        draft.replace("expenses", _upsert_expenses(existing_expenses, changed_rows))
        draft.append(ISSUED_IDS_TABLE, inserts.select("feed_id", "expense_id"))
        record_versions(draft, corrections)
        append_new_rows(draft, DISCARDED_BATCHES_TABLE, violations, violations.columns)
        _validate(draft, changed_rows)
    return store["expenses"]


def _validate(draft: Draft, changed_rows: DataFrame) -> None:
    """Enforce key constraints on the full staged table and check constraints on changed rows.

    Pre-existing check violations were not caused by these batches, so they do not block them.
    """
    staged_rows = get_existing_rows(draft, "expenses", changed_rows, ["expense_id"])
    constraints = declared_keys(EXPENSE, "expenses") + declared_checks(
        EXPENSE, "changed_expenses"
    )
    enforce_constraints(
        {"expenses": draft["expenses"], "changed_expenses": staged_rows}, constraints
    )


def purge_deleted_expenses(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Purge soft-deleted expenses unless they are referenced, and return the outcome for each.

    Purged rows are archived in full in ``purged_expenses``.
    """
    store = open_store(spark, source, target)
    expenses = store["expenses"]
    outcomes = materialize(
        count_references(
            expenses.where("is_deleted_flag"),
            "expense_id",
            reports=store["expense_reports"].select("expense_id"),
            exceptions=store["expense_exceptions"].select("expense_id"),
        ).withColumn(
            "outcome", expr("IF(reports + exceptions = 0, 'purged', 'blocked')")
        )
    )
    blocked = outcomes.where("outcome = 'blocked'").select(expenses.columns)
    purged = outcomes.where("outcome = 'purged'").select(expenses.columns)
    with validated_transaction(store) as draft:
        draft.append("purged_expenses", purged)
        retire_ids(draft, "expenses", purged.select("expense_id"))
        draft.replace(
            "expenses", expenses.where("is_deleted_flag IS NOT TRUE").union(blocked)
        )
    return outcomes.select("expense_id", "reports", "exceptions", "outcome")
