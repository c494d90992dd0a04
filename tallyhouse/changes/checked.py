"""Enforce a loaded model's constraints and guards on any job's writes.

Jobs write their tables as usual. Before commit, added data directories are validated against the
declared constraints, and removed ones against the update and delete guards. Only key columns are
read from unchanged directories.
"""

from contextlib import AbstractContextManager
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallyhouse.changes.guarded import get_referencing_ids, find_key_conflict_candidates
from tallyhouse.errors import ChangeRefused
from tallyhouse.functions.labels import first_matching_label
from tallyhouse.model import Model, Table
from tallyhouse.operators.constraints import (
    declared_checks,
    declared_foreign_keys,
    declared_keys,
    enforce_constraints,
)
from tallyhouse.operators.existence import raise_if_any_rows
from tallyhouse.operators.mutations import find_delete_blockers
from tallyhouse.session import JobPool
from tallyhouse.sources import Draft, Store
from tallyhouse.sources.folders import materialize, scratch_scope


def validated_transaction(
    store: Store, erasing: bool = False
) -> AbstractContextManager[Draft]:
    """Wrap ``store.change()`` with model validation. Also works on plain input tables.

    Tables in a loaded model can be written under either of their names. Setting ``erasing``
    allows deletes from erasable tables that would otherwise reject them.
    """
    return store.change(partial(_validate_models, erasing))


@scratch_scope()
def _validate_models(erasing: bool, draft: Draft) -> None:
    with JobPool(draft.store.spark) as pool:
        futures = [
            pool.submit(validator, draft, model, model[name])
            for validator in (
                partial(_validate_removed_rows, erasing),
                _validate_added_rows,
            )
            for model in draft.store.models
            for name in model.names
            if name in draft.written
        ]
    for future in futures:
        future.result()


def _validate_added_rows(draft: Draft, model: Model, table: Table) -> None:
    _, added = draft.difference(table.name)
    tables = {field.parent: draft[field.parent] for field in table.foreign_keys}
    tables[table.name] = added
    constraints = declared_checks(table) + declared_foreign_keys(model, table)
    for constraint in declared_keys(table):
        name = f"{table.name}({', '.join(constraint.columns)})"
        is_full_rewrite = draft.rewrites(table.name)
        tables[name] = (
            added
            if is_full_rewrite
            else find_key_conflict_candidates(draft, table, constraint.columns, added)
        )
        constraints.append(replace(constraint, table=name))
    enforce_constraints(tables, constraints)


def _validate_removed_rows(
    erasing: bool, draft: Draft, model: Model, table: Table
) -> None:
    if not table.key:
        return
    deleted_keys, updated_keys = _get_deleted_and_updated_keys(draft, table)
    rejection_reason = None if erasing and table.erasable else table.delete_refusal
    violations = find_delete_blockers(
        deleted_keys, get_referencing_ids(draft, model, table.name), rejection_reason
    )
    for column, rows in updated_keys.items():
        violations[ChangeRefused(f"An update may not assign {column}")] = rows
    raise_if_any_rows(violations)


def _get_deleted_and_updated_keys(
    draft: Draft, table: Table
) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Return the deleted keys and, for each protected column, the keys of rows that change it.

    A single join computes both, and only keys that could violate a guard are materialized.
    """
    (removed, added), key_columns = draft.difference(table.name), list(table.key)
    if not table.protected:
        delete_candidates = (
            removed.limit(0) if draft.keeps_keys(table.name, key_columns) else removed
        )
        return (
            delete_candidates.select(key_columns).join(added, key_columns, "left_anti"),
            {},
        )
    new_value_exprs = [f"{column} AS _new_{column}" for column in table.protected]
    joined = removed.join(
        added.selectExpr(*key_columns, *new_value_exprs, "true AS _stays"),
        key_columns,
        "left",
    )
    change_predicates = {
        column: f"{column} IS DISTINCT FROM _new_{column}" for column in table.protected
    }
    change_label = first_matching_label(
        {"_gone": "_stays IS NULL", **change_predicates}
    ).alias("_change")
    changed_keys = materialize(
        joined.select(*key_columns, change_label).where("_change IS NOT NULL")
    )
    updated_keys = {
        column: changed_keys.where(col("_change") == column)
        for column in table.protected
    }
    return changed_keys.where("_change = '_gone'"), updated_keys
