"""Ad hoc inserts, updates and deletes on a loaded model, with all declared constraints enforced.

The functions write to a draft and raise if a guard or constraint check fails, so multiple calls
in one ``with store.change()`` block are committed atomically.

String comparisons in conditions and assignments ignore case and trailing spaces, but values are
stored as written. For a table that is range-partitioned by its key, only the affected partitions
are rewritten.
"""

from collections import ChainMap
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when

from tallyhouse.changes.ledger import next_id, retire_ids
from tallyhouse.functions.patterns import replace_in_sql
from tallyhouse.functions.text import (
    strip_collation,
    apply_collation,
    adapt_expression_for_collation,
    query_collated,
    resolving_collated,
)
from tallyhouse.model import Model, Table
from tallyhouse.operators import mutations
from tallyhouse.operators.conform import fit, conform_by_position
from tallyhouse.operators.constraints import (
    Unique,
    declared_checks,
    declared_foreign_keys,
    declared_keys,
    enforce_constraints,
)
from tallyhouse.operators.existence import raise_if_any_rows
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.ordering import number_rows
from tallyhouse.sources import Draft, Tables
from tallyhouse.sources.folders import materialize
from tallyhouse.sources.layouts import IdRanges
from tallyhouse.sources.reads import read_keys

_MATCH_COLUMN = "_matches"


def insert_rows(
    draft: Draft,
    model: Model,
    table_name: str,
    df: DataFrame,
    number_by: Sequence[str] = (),
) -> DataFrame:
    """Append rows to a table and return them as stored. Missing columns are set to null.

    If ``number_by`` is given, rows are assigned the next available ids, ordered by those columns.
    """
    table = model[table_name]
    if unknown_columns := sorted(set(df.columns) - {*table.columns, *number_by}):
        raise ValueError(f"{table_name} has no column {', '.join(unknown_columns)}")
    if number_by:
        [key] = table.key
        df = number_rows(df, key, number_by, start=next_id(draft, table_name, key))
    else:
        df = materialize(df)
    missing_columns = {
        column: lit(None) for column in table.columns if column not in df.columns
    }
    aligned = df.withColumns(missing_columns).select(table.columns)
    inserted = conform_by_position(aligned, table.fields, strict=True).drop("fits")

    # Only uniqueness checks need the existing rows; other constraints run on the new rows alone.
    row_constraints = declared_checks(table) + declared_foreign_keys(model, table)
    enforce_constraints(ChainMap({table_name: inserted}, draft), row_constraints)
    draft.append(table_name, inserted)
    _enforce_keys(draft, table, declared_keys(table), inserted)
    return inserted


def _enforce_keys(
    draft: Draft, table: Table, unique_keys: Sequence[Unique], written_rows: DataFrame
) -> None:
    for constraint in unique_keys:
        enforce_constraints(
            {
                table.name: find_key_conflict_candidates(
                    draft, table, constraint.columns, written_rows
                )
            },
            [constraint],
        )


def find_key_conflict_candidates(
    tables: Tables, table: Table, key_columns: Sequence[str], df: DataFrame
) -> DataFrame:
    """Return possible key conflicts: table rows that match ``df`` on all non-text key columns."""
    if not (
        non_text_columns := [
            column for column in key_columns if not table[column].is_text
        ]
    ):
        return tables[table.name]
    keys = df.select(non_text_columns).distinct()
    return lookup(
        tables[table.name], keys, non_text_columns, "left_semi", nulls_match=True
    )


def get_referencing_ids(
    tables: Tables, model: Model, table_name: str
) -> dict[str, DataFrame]:
    """Return the ids in each foreign key column that references a table, aliased to its key."""
    return {
        f"{child.name}.{field.name}": tables[child.name]
        .select(field.name)
        .toDF(*model[table_name].key)
        for child, field in model.referrers(table_name)
    }


def _flag_matching_rows(
    tables: Tables, model: Model, table_name: str, where: Column | str
) -> DataFrame:
    """Return the collated table with ``_MATCH_COLUMN`` flagging the rows that match ``where``.

    A SQL condition may query any table in the model by its qualified or unqualified name. Both
    resolve against ``tables``, including earlier changes in the same draft.
    """
    df = apply_collation(tables[table_name])
    if isinstance(where, Column):
        with resolving_collated(df.sparkSession):
            return df.withColumn(
                _MATCH_COLUMN, adapt_expression_for_collation(df, where)
            )
    qualifier_pattern = rf"`?\b{model.name}`?\.(?=`?(?:{'|'.join(model.names)})\b)"
    condition = replace_in_sql(where, qualifier_pattern, lambda _: "")
    condition = condition.replace("{", "{{").replace("}", "}}")
    referenced_names = [
        name for name in model.names if name != table_name and name in where.lower()
    ]
    query_tables = {table_name: df} | {
        name: apply_collation(tables[name]) for name in referenced_names
    }
    ctes = ", ".join(f"`{name}` AS (TABLE {{{name}}})" for name in query_tables)
    query = (
        f"WITH {ctes} SELECT *, ({condition}) AS {_MATCH_COLUMN} FROM `{table_name}`"
    )
    return query_collated(df.sparkSession, query, **query_tables)


def get_matching_rows(
    tables: Tables, model: Model, table_name: str, where: Column | str
) -> DataFrame:
    return strip_collation(
        _flag_matching_rows(tables, model, table_name, where)
        .where(_MATCH_COLUMN)
        .drop(_MATCH_COLUMN)
    )


def update_rows(
    draft: Draft,
    model: Model,
    table_name: str,
    where: Column | str,
    assignments: Mapping[str, Column],
) -> None:
    """Update the matching rows.

    New values must conform to the schema. Key and protected columns cannot be assigned.
    """
    table, df = model[table_name], _flag_matching_rows(draft, model, table_name, where)
    if unknown_columns := sorted(set(assignments) - set(table.columns)):
        raise ValueError(f"{table_name} has no column {', '.join(unknown_columns)}")
    temp_columns = {column: f"_new_{column}" for column in assignments}
    with resolving_collated(df.sparkSession):
        value_exprs = {
            temp_columns[column]: when(
                col(_MATCH_COLUMN), adapt_expression_for_collation(df, value)
            )
            for column, value in assignments.items()
        }
        df = strip_collation(df.withColumns(value_exprs))
    new_values = (
        df.where(_MATCH_COLUMN).select(*temp_columns.values()).toDF(*temp_columns)
    )
    conform_by_position(
        new_values, [table[column] for column in assignments], strict=True
    )

    conformed_values = {
        column: fit(col(temp_columns[column]), dtype, table[column])
        for column, dtype in new_values.dtypes
    }
    updated = mutations.update(
        df, col(_MATCH_COLUMN), conformed_values, table.key + table.protected
    )
    changed = updated.where(_MATCH_COLUMN).select(table.columns)
    if _is_range_partitioned_by_key(draft, table):
        draft.upsert(table_name, changed := materialize(changed), list(table.key))
    else:
        draft.replace(table_name, updated.select(table.columns))
    unique_keys = [
        key for key in declared_keys(table) if set(key.columns) & set(assignments)
    ]
    foreign_keys = [
        key for key in declared_foreign_keys(model, table) if key.column in assignments
    ]
    enforce_constraints(
        ChainMap({table_name: changed}, draft), declared_checks(table) + foreign_keys
    )
    _enforce_keys(draft, table, unique_keys, changed)


def delete_rows(
    draft: Draft, model: Model, table_name: str, where: Column | str
) -> DataFrame:
    """Delete and return the matching rows. Does not cascade; raises if any row is referenced."""
    table = model[table_name]
    df = _flag_matching_rows(draft, model, table_name, where)
    referencing_ids = get_referencing_ids(draft, model, table_name)
    remaining = mutations.delete(
        df, col(_MATCH_COLUMN), referencing_ids, table.delete_refusal
    )
    deleted = strip_collation(df.where(_MATCH_COLUMN).drop(_MATCH_COLUMN))
    if table.delete_refusal is None:
        _retire_deleted_ids(draft, table, deleted)
        if _is_range_partitioned_by_key(draft, table):
            draft.remove(table_name, materialize(deleted.select(*table.key)))
        else:
            draft.replace(table_name, strip_collation(remaining.drop(_MATCH_COLUMN)))
    return deleted


def get_rows_by_keys(tables: Tables, table: Table, keys: DataFrame) -> DataFrame:
    """Return the rows that match ``keys``, which may contain any of the table's columns."""
    if unknown_columns := sorted(set(keys.columns) - set(table.columns)):
        raise ValueError(
            f"Rows of {table.name} cannot be named by {', '.join(unknown_columns)}"
        )
    return read_keys(tables, table.name, keys)


def delete_keys(
    draft: Draft, model: Model, table_name: str, keys: DataFrame
) -> DataFrame:
    """Delete and return the rows that match ``keys``, with the same checks as ``delete_rows``.

    For a table partitioned by id range, only the affected partitions are read and rewritten.
    """
    table = model[table_name]
    deleted = materialize(get_rows_by_keys(draft, table, keys))
    referencing_ids = get_referencing_ids(draft, model, table_name)
    raise_if_any_rows(
        mutations.find_delete_blockers(deleted, referencing_ids, table.delete_refusal)
    )
    if table.delete_refusal is None:
        _retire_deleted_ids(draft, table, deleted)
        draft.remove(table_name, deleted.select(keys.columns).distinct())
    return deleted


def _is_range_partitioned_by_key(draft: Draft, table: Table) -> bool:
    files = draft.files_of(table.name)
    return (
        bool(files)
        and isinstance(files.layout, IdRanges)
        and files.layout.key in table.key
    )


def _retire_deleted_ids(draft: Draft, table: Table, deleted: DataFrame) -> None:
    if len(table.key) == 1:
        retire_ids(draft, table.name, deleted.select(*table.key))
