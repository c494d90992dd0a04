"""Validated updates and deletes, as transformations that return a table's next version."""

from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from tallyhouse.errors import ChangeRefused, RowsInUse
from tallyhouse.operators.existence import raise_if_any_rows
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.key_batches import materialise_key_batch


def update(
    df: DataFrame,
    condition: Column,
    assignments: Mapping[str, Column],
    protected_columns: Collection[str] = (),
) -> DataFrame:
    """Apply assignments to the matching rows, evaluating each against the pre-update values.

    Assigning a protected column is rejected even if no row matches or no value would change.
    """
    dtypes = dict(df.dtypes)
    if unknown_columns := sorted(set(assignments) - set(dtypes)):
        raise ValueError(f"No such column: {', '.join(unknown_columns)}")
    if rejected_columns := sorted(set(assignments) & set(protected_columns)):
        raise ChangeRefused(f"An update may not assign {', '.join(rejected_columns)}")
    return df.withColumns(
        {
            name: when(condition, value.cast(dtypes[name])).otherwise(col(name))
            for name, value in assignments.items()
        }
    )


def delete(
    df: DataFrame,
    condition: Column,
    child_dfs: Mapping[str, DataFrame] | None = None,
    rejection_message: str | None = None,
) -> DataFrame:
    """Delete the matching rows; a null condition does not match.

    ``child_dfs`` maps each child table's name to its foreign key values, with columns named as in
    ``df``. Deleting a referenced row is rejected. If ``rejection_message`` is set, deleting any row
    is rejected. A delete that matches no rows always succeeds.
    """
    raise_if_any_rows(
        find_delete_blockers(df.where(condition), child_dfs or {}, rejection_message)
    )
    return df.where(~condition.eqNullSafe(True))


def find_delete_blockers(
    to_delete_df: DataFrame,
    child_dfs: Mapping[str, DataFrame],
    rejection_message: str | None,
) -> dict[Exception, DataFrame]:
    """Map each possible delete error to the rows that would cause it, foreign key errors first."""
    keys = {tuple(child_df.columns) for child_df in child_dfs.values()}
    key_batches = {
        key: materialise_key_batch(to_delete_df.select(*key)) for key in keys
    }
    blockers = {
        RowsInUse(f"{child_table} still refers to rows that would be deleted"): lookup(
            child_df,
            key_batches[tuple(child_df.columns)],
            child_df.columns,
            "left_semi",
        )
        for child_table, child_df in child_dfs.items()
    }
    return (
        {**blockers, ChangeRefused(rejection_message): to_delete_df}
        if rejection_message
        else blockers
    )
