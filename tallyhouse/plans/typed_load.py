"""Load typed exports of the expense tables as one model, enforcing its declared constraints."""

from itertools import chain

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import coalesce, count, lit

from tallyhouse.functions.labels import first_matching_label
from tallyhouse.model import EXPENSE_MODEL, Table
from tallyhouse.model.spec import group_by_dependency_level
from tallyhouse.operators.constraints import (
    declared_checks,
    declared_foreign_keys,
    flag_orphans,
    find_duplicate_keys,
)
from tallyhouse.operators.joins import lookup, union_all
from tallyhouse.sources import Draft, Source, Store, Tables, open_store
from tallyhouse.sources.folders import materialize, scratch_scope
from tallyhouse.sources.layouts import Layout
from tallyhouse.sources.tables import INPUT_NAMES


def rejected_table_name(name: str) -> str:
    return f"{name}_refused"


def store_expense_tables(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Store the typed expense tables as the target's model and count stored and rejected rows.

    Row ids are preserved. A row is rejected if a value is missing or too wide, if it references a
    row that is not stored, or if its key is duplicated. Rejected rows are written to
    ``<table>_refused`` with the first rule they violate.
    """
    store = store_typed_tables(open_store(spark, source, target))
    if target:
        store.offer_names()
    outcomes = union_all(
        union_all([store[name], store[rejected_table_name(name)]]).select(
            lit(name).alias("table_name"),
            coalesce("reason", lit("stored")).alias("outcome"),
        )
        for name in EXPENSE_MODEL.names
    )
    return outcomes.groupBy(outcomes.columns).agg(count("*").alias("row_count"))


@scratch_scope()
def store_typed_tables(store: Store) -> Store:
    """Atomically replace the store's expense model with its typed base tables."""
    with store.change() as draft:
        for table in chain(*group_by_dependency_level(EXPENSE_MODEL.tables)):
            validated_df = _with_rejection_reason(
                store.base[INPUT_NAMES[table.name]], table, draft
            )
            _write_validated(draft, table, validated_df)
    return store


def _write_validated(draft: Draft, table: Table, validated_df: DataFrame) -> None:
    """Write valid rows to the table and the rest to its rejected-rows table.

    Rows that need a shuffle, for a foreign key join or a layout, are materialized so validation
    runs once. Others are written directly, and rescanned only if that write observed a rejection.
    """
    existing_files = draft.files_of(table.name)
    if table.foreign_keys or (existing_files and existing_files.layout != Layout()):
        validated_df = materialize(validated_df)
        draft.replace(table.name, _filter_valid_rows(validated_df))
    else:
        observation = Observation()
        draft.replace(
            table.name,
            _filter_valid_rows(
                validated_df.observe(observation, count("reason").alias("refused"))
            ),
        )
        draft.finish()
        if not observation.get["refused"]:
            validated_df = validated_df.limit(0)
    draft.replace(
        rejected_table_name(table.name), validated_df.where("reason IS NOT NULL")
    )


def _filter_valid_rows(validated_df: DataFrame) -> DataFrame:
    return validated_df.where("reason IS NULL").drop("reason")


def _with_rejection_reason(
    input_df: DataFrame, table: Table, parents: Tables
) -> DataFrame:
    df = input_df
    error_conditions = {check.name: check.broken_if for check in declared_checks(table)}
    for rule in declared_foreign_keys(EXPENSE_MODEL, table):
        error_conditions[rule.name] = f"{rule.column}_is_orphan"
        df = flag_orphans(
            df, rule.column, rule.parents.keys(parents), error_conditions[rule.name]
        )
    if table.key:
        error_conditions["primary_key"] = "copies > 1"
        # Materialize the duplicate keys so Spark knows they are few and avoids shuffling all rows.
        df = lookup(
            df, materialize(find_duplicate_keys(input_df, table.key)), table.key, "left"
        )
    return df.select(
        *table.columns, first_matching_label(error_conditions).alias("reason")
    )
