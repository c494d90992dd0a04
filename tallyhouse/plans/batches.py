"""Incrementally load batches of raw lines into models that may already contain data."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_list, expr, lit, struct, when

from tallyhouse.changes.ledger import next_id
from tallyhouse.errors import ChangeRefused
from tallyhouse.functions.clock import resolve_run_time
from tallyhouse.model import MODELS
from tallyhouse.operators.constraints import row_counts
from tallyhouse.operators.control_totals import ControlTotals, compute_control_totals
from tallyhouse.operators.joins import lookup, union_all
from tallyhouse.operators.ordering import group_sum, number_rows, position, scan_groups
from tallyhouse.plans.load import REJECTION_GROUPS, create_tables, require_row_counts
from tallyhouse.plans.verdicts import validate_lines
from tallyhouse.sources import Draft, Source, Store, open_store
from tallyhouse.sources.folders import materialize, scratch_scope

# The outcome of each line in each batch, and the rejected lines in their raw form.
OUTCOMES_TABLE = "batch_outcomes"
QUARANTINE_TABLE = "batch_quarantine"

_RAW_LINE_COLUMNS = ["line_id", "model_name", "table_name", "column_names", "literals"]


@scratch_scope()
def append_batch(
    store: Store, lines: DataFrame, batch: int, load_time: datetime | None = None
) -> DataFrame:
    """Atomically append a numbered batch of raw lines and return each line's outcome.

    Keys and foreign keys are validated against the existing rows and the batch itself, and identity
    columns continue from the last issued ID. Replaying a batch is a no-op; reusing its number for
    different lines raises ``ChangeRefused``.
    """
    mark = f"batch.{batch}.totals"
    totals = compute_control_totals({mark: lines.select(_RAW_LINE_COLUMNS)}, [mark])[
        mark
    ]
    if mark not in store.marks:
        create_tables(store, *MODELS)
        with store.change() as draft:
            _append_batch(draft, lines, batch, load_time)
            draft.marks[mark] = totals
    elif (stored_totals := ControlTotals(*store.marks[mark])) != totals:
        raise ChangeRefused(
            f"Batch {batch} had {stored_totals.rows} lines, not these; renumber them"
        )
    return store[OUTCOMES_TABLE].where(col("batch") == batch)


def _append_batch(
    draft: Draft, lines: DataFrame, batch: int, load_time: datetime | None
) -> None:
    tables = {table.name: table for model in MODELS for table in model.tables}
    validation = validate_lines(lines, MODELS, load_time, stored=draft)
    outcomes_df = validation.reasons()
    insert_counts = dict(
        outcomes_df.where("reason IS NULL").groupBy("table_name").count().collect()
    )
    counts_before = (
        dict(row_counts(draft, insert_counts).collect()) if insert_counts else {}
    )

    issued_id_dfs = [outcomes_df.selectExpr("line_id", "line_id AS issued_id").limit(0)]
    for table in map(tables.get, insert_counts):
        valid_df = validation.accepted(table)
        if table.identity:
            [key] = table.key
            valid_df = number_rows(
                valid_df, key, ["line_id"], start=next_id(draft, table.name, key)
            )
            issued_id_dfs.append(valid_df.selectExpr("line_id", f"{key} AS issued_id"))
        draft.append(table.name, valid_df.select(table.columns))

    rejection_labels = [
        when(col("reason").isin(*reasons), name)
        for name, reasons in REJECTION_GROUPS.items()
    ]
    outcomes_df = outcomes_df.join(union_all(issued_id_dfs), "line_id", "left").select(
        "line_id",
        "table_name",
        lit(batch).alias("batch"),
        coalesce(*rejection_labels, "reason", lit("loaded")).alias("outcome"),
        "issued_id",
    )
    draft.append(OUTCOMES_TABLE, outcomes_df)
    draft.append(
        QUARANTINE_TABLE, validation.quarantine().withColumn("batch", lit(batch))
    )
    if insert_counts:
        require_row_counts(
            draft,
            {name: counts_before[name] + insert_counts[name] for name in insert_counts},
        )


@scratch_scope()
def append_load_batches(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    load_time: datetime | None = None,
    batches: int = 4,
    first_batch: int = 1,
) -> DataFrame:
    """Append the raw lines in batches and return each line's batch, outcome and issued ID.

    Each model's lines are split in line order into equal-sized ``batches``. Each batch is committed
    separately, so an interrupted run can resume. A line whose parent only arrives in a later batch
    is permanently rejected as an orphan. For later loads, set ``first_batch`` above those used.
    """
    store = open_store(spark, source, target)
    load_time = resolve_run_time(load_time)
    lines = store["load_rows"]
    numbered_df = scan_groups(
        lines.select("model_name", "line_id"),
        ["model_name"],
        ["line_id"],
        place=position(),
        size=group_sum(lit(1)),
    )
    boundaries_df = materialize(
        numbered_df.groupBy(
            "model_name", expr(f"{batches:d} * (place - 1) DIV size AS turn")
        )
        .agg(F.min("line_id").alias("first_line"))
        .groupBy("model_name")
        .agg(collect_list(struct("turn", "first_line")).alias("starts"))
    )
    batch_index = expr(
        "array_max(filter(starts, start -> start.first_line <= line_id)).turn"
    )
    with_boundaries_df = lookup(lines, boundaries_df, "model_name")
    batch_numbers = range(first_batch, first_batch + batches)
    for batch in batch_numbers:
        append_batch(
            store,
            with_boundaries_df.where(batch_index == batch - first_batch),
            batch,
            load_time,
        )
    return store[OUTCOMES_TABLE].where(col("batch").isin(*batch_numbers))
