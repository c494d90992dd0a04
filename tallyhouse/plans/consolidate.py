"""Import another site's expense records, remapping their independently assigned IDs."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tallyhouse.changes.checked import validated_transaction
from tallyhouse.changes.ledger import get_next_available_id
from tallyhouse.model import EXPENSE_MODEL
from tallyhouse.operators.constraints import row_counts
from tallyhouse.operators.joins import lookup, union_all
from tallyhouse.operators.ordering import number_rows
from tallyhouse.plans.load import require_row_counts
from tallyhouse.plans.raw_lines import filter_model_lines
from tallyhouse.plans.verdicts import validate_lines
from tallyhouse.sources import Draft, Source, open_store
from tallyhouse.sources.folders import scratch_scope
from tallyhouse.sources.tables import EXPENSE_TABLES, INPUT_NAMES

# The mapping from each imported row's site and source ID to its new IDs, and the rejected lines.
ID_MAP_TABLE = "site_id_map"
QUARANTINE_TABLE = "site_quarantine"

# Maps each primary or foreign key column to the table that owns its IDs.
ID_COLUMNS = {
    "employee_id": "employee",
    "manager_id": "employee",
    "expense_id": "expense",
    "report_id": "report",
}


@scratch_scope()
def consolidate_expense_sites(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    load_time: datetime | None = None,
    site: str = "other",
) -> DataFrame:
    """Append a site's raw expense lines to the stored tables and return each row's new IDs.

    IDs are assigned in line order, above every existing or referenced ID, so existing orphans
    cannot match a new row. Foreign keys are remapped, and ``manager_id`` is set to null if the
    manager was not loaded. Idempotent per ``site``.
    """
    store = open_store(spark, source, target)
    mark = f"consolidated.{site}"
    if mark not in store.marks:
        with validated_transaction(store) as draft:
            _add_site(draft, site, load_time)
            draft.marks[mark] = True
    return (
        store[ID_MAP_TABLE]
        .where(col("site") == site)
        .select("line_id", "table_name", *ID_COLUMNS)
    )


def _add_site(draft: Draft, site: str, load_time: datetime | None) -> None:
    validation = validate_lines(
        filter_model_lines(draft["load_rows"], EXPENSE_MODEL),
        [EXPENSE_MODEL],
        load_time,
    )
    valid_dfs = {
        table.name: validation.accepted(table) for table in EXPENSE_MODEL.tables
    }
    # Reports have no source ID, so use line_id as a surrogate key.
    valid_dfs["report"] = valid_dfs["report"].withColumn("report_id", col("line_id"))
    new_ids = {
        name: _assign_new_ids(draft, name, valid_dfs[name])
        for name in set(ID_COLUMNS.values())
    }
    all_tables = valid_dfs | {name: draft[name] for name in EXPENSE_TABLES}
    counts = dict(row_counts(all_tables, all_tables).collect())

    appended_dfs = []
    for table in EXPENSE_MODEL.tables:
        source_id = col(*table.key) if table.key else lit(None)
        df = valid_dfs[table.name].withColumns(
            {"table_name": lit(table.name), "site_id": source_id}
        )
        for column in (name for name in table.columns if name in ID_COLUMNS):
            df = lookup(
                df, new_ids[ID_COLUMNS[column]].toDF("new_id", column), column, "left"
            )
            df = df.drop(column).withColumnRenamed("new_id", column)
        draft.append(INPUT_NAMES[table.name], df.select(table.columns))
        appended_dfs.append(df)

    site_col = lit(site).alias("site")
    id_map_df = union_all(appended_dfs).select(
        site_col, "line_id", "table_name", "site_id", *ID_COLUMNS
    )
    draft.append(ID_MAP_TABLE, id_map_df)
    draft.append(QUARANTINE_TABLE, validation.quarantine().select(site_col, "*"))
    require_row_counts(
        draft,
        {name: counts[name] + counts[table] for table, name in INPUT_NAMES.items()},
    )


def _assign_new_ids(draft: Draft, owner_table: str, df: DataFrame) -> DataFrame:
    """Return a mapping from source ID to new ID for the incoming rows of ``owner_table``."""
    used_ids_df = union_all(
        draft[name].select(col(column).alias("id"))
        for table, name in INPUT_NAMES.items()
        for column in EXPENSE_MODEL[table].columns
        if ID_COLUMNS.get(column) == owner_table
    )
    start_id = get_next_available_id(draft, INPUT_NAMES[owner_table], used_ids_df)
    source_ids_df = df.select("line_id", *EXPENSE_MODEL[owner_table].key)
    return number_rows(source_ids_df, "new_id", ["line_id"], start_id).drop("line_id")
