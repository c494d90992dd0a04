"""Dry-run previews of the rows that a conditional update or delete would affect.

The source is a loaded model. For the expense model, it can also be a directory of typed tables.
"""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.changes.guarded import get_matching_rows, get_referencing_ids
from tallyhouse.model import resolve
from tallyhouse.operators.constraints import count_references
from tallyhouse.sources import Source, open_tables
from tallyhouse.sources.loaded import with_model_names
from tallyhouse.sources.tables import literal_table


def preview_matching_rows(
    spark: SparkSession,
    source: Source,
    table: str = "expense.expense",
    where: str = "expense_currency = 'EUR'",
) -> DataFrame:
    """Return the stored rows that match a condition, ignoring case and trailing spaces."""
    model, table_def = resolve(table)
    tables = with_model_names(open_tables(spark, source), model)
    return get_matching_rows(tables, model, table_def.name, where)


def delete_blockers(
    spark: SparkSession,
    source: Source,
    table: str = "expense.expense",
    where: str = "is_deleted_flag",
) -> DataFrame:
    """Count the references that would block a delete, per matched row and foreign key column.

    Only the blocking rows are counted and shuffled; all others are filtered out map-side.
    """
    model, table_def = resolve(table)
    tables = with_model_names(open_tables(spark, source), model)
    if not (referencing_ids := get_referencing_ids(tables, model, table_def.name)):
        return literal_table(
            spark, [], "row_id bigint, referrer string, referring_rows bigint"
        )
    [key] = table_def.key
    matched_ids = get_matching_rows(tables, model, table_def.name, where).select(key)
    return (
        count_references(matched_ids, key, **referencing_ids)
        .unpivot(key, None, "referrer", "referring_rows")
        .where("referring_rows > 0")
        .selectExpr(f"bigint({key}) AS row_id", "referrer", "referring_rows")
    )
