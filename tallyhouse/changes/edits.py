"""Validated inserts, updates and deletes on any table of a loaded model, each committed atomically.

Table names can be qualified with the model, as in ``expense.report``, or unqualified.
"""

from pyspark.sql import Column, DataFrame

from tallyhouse.changes import guarded
from tallyhouse.model import Model, Table, resolve
from tallyhouse.plans.load import require_model
from tallyhouse.sources import Store


def insert_into(store: Store, table: str, rows: DataFrame) -> DataFrame:
    """Insert rows if all satisfy the declared constraints, and return them as stored."""
    model, table_def = _resolve_model_table(store, table)
    order_columns = rows.columns if table_def.identity else ()
    with store.change() as draft:
        return guarded.insert_rows(draft, model, table_def.name, rows, order_columns)


def update_where(
    store: Store, table: str, where: str, **assignments: Column
) -> DataFrame:
    """Update matching rows, subject to constraints and guards, and return their previous values."""
    if not assignments:
        raise ValueError("An update must assign at least one column")
    model, table_def = _resolve_model_table(store, table)
    original_rows = guarded.get_matching_rows(store, model, table_def.name, where)
    with store.change() as draft:
        guarded.update_rows(draft, model, table_def.name, where, assignments)
    return original_rows


def delete_where(store: Store, table: str, where: str) -> DataFrame:
    """Delete and return matching rows, unless a foreign key or a guard blocks the delete."""
    model, table_def = _resolve_model_table(store, table)
    with store.change() as draft:
        return guarded.delete_rows(draft, model, table_def.name, where)


def delete_by_keys(
    store: Store, table: str, keys: DataFrame, preview: bool = False
) -> DataFrame:
    """Delete and return rows matching ``keys``. With ``preview``, return them without deleting."""
    model, table_def = _resolve_model_table(store, table)
    if preview:
        return guarded.get_rows_by_keys(store, table_def, keys)
    with store.change() as draft:
        return guarded.delete_keys(draft, model, table_def.name, keys)


def _resolve_model_table(store: Store, table: str) -> tuple[Model, Table]:
    model, table_def = resolve(table)
    require_model(store, model)
    return model, table_def
