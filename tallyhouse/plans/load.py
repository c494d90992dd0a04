"""Load a model from raw lines into a store and quarantine the rejected lines.

Relative dates are resolved against ``load_time``, which defaults to the current time.
"""

from collections import Counter
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tallyhouse.errors import ConstraintViolation
from tallyhouse.functions.money import total
from tallyhouse.model import CAMP_MODEL, EXPENSE_MODEL, MODELS, Kind, Model, Table
from tallyhouse.operators.constraints import reconcile_counts
from tallyhouse.operators.joins import union_all
from tallyhouse.operators.ordering import number_rows
from tallyhouse.plans.raw_lines import filter_model_lines
from tallyhouse.plans.verdicts import ValidationResult, validate_lines
from tallyhouse.session import JobPool
from tallyhouse.sources import Draft, Source, Store, Tables, open_store, open_tables
from tallyhouse.sources.folders import scratch_scope
from tallyhouse.sources.tables import literal_table

# Maps each load summary column to the rejection reasons it counts.
REJECTION_GROUPS = {
    "bad_value": ("malformed", "missing", "bad_literal"),
    "orphan": ("orphan",),
    "duplicate": ("duplicate_key", "duplicate_slot"),
}
_SUMMARY_SCHEMA = "table_name string, loaded bigint, bad_value bigint, orphan bigint, duplicate bigint"


def quarantine_table_name(model: Model) -> str:
    return f"{model.name}_quarantine"


@scratch_scope()
def load_tables(
    draft: Draft,
    model: Model,
    names: Sequence[str],
    load_time: datetime | None = None,
    loaded: Sequence[str] = (),
) -> DataFrame:
    """Load the named tables from ``load_rows`` into a draft and quarantine the rejected lines.

    ``loaded`` lists the tables written by earlier stages of this load. If empty, the quarantine is
    overwritten and also receives the model's lines for undeclared tables. Returns the loaded and
    rejected line counts per table.
    """

    def write_table(table: Table, validation: ValidationResult) -> Counter:
        valid_df = validation.accepted(table)
        if table.identity:
            valid_df = number_rows(valid_df, table.key[0], ["line_id"])
        draft.replace(table.name, valid_df.select(table.columns))
        return Counter({(table.name, "loaded"): draft[table.name].count()})

    table_name = col("table_name")
    in_stage = table_name.isin(*names) | (
        lit(not loaded) & ~table_name.isin(model.names)
    )
    lines = filter_model_lines(draft["load_rows"], model).where(in_stage)
    for name in names:
        _create_table(draft, model[name])
    with JobPool(lines.sparkSession) as pool:
        input_df = filter_model_lines(lines, model, *names).withColumn(
            "reason", lit("given")
        )
        count_futures = [pool.submit(_count_reasons, input_df)]
        validation = validate_lines(
            lines,
            [model],
            load_time,
            stored={name: draft[name] for name in loaded},
            on_judged=lambda *args: count_futures.append(
                pool.submit(write_table, *args)
            ),
        )
        (draft.append if loaded else draft.replace)(
            quarantine_table_name(model), validation.quarantine()
        )
        rejected_counts = _count_reasons(
            filter_model_lines(draft[quarantine_table_name(model)], model, *names)
        )
    summary = _reconcile_counts(
        sum((future.result() for future in count_futures), rejected_counts), names
    )
    return literal_table(lines.sparkSession, summary, _SUMMARY_SCHEMA)


def _create_table(draft: Draft, table: Table) -> None:
    draft.create(table.name, {field.name: field.spark_type for field in table.fields})


def _count_reasons(lines: DataFrame) -> Counter:
    counts = lines.groupBy("table_name", "reason").count().collect()
    return Counter({(name, reason): count for name, reason, count in counts})


def _reconcile_counts(counts: Counter, names: Sequence[str]) -> list[tuple]:
    """Return the summary rows. Raises unless loaded + rejected equals each table's input count."""
    summary = []
    for name in names:
        line_counts = Counter(
            {outcome: n for (table, outcome), n in counts.items() if table == name}
        )
        rejected_counts = [
            sum(line_counts[reason] for reason in group)
            for group in REJECTION_GROUPS.values()
        ]
        if line_counts["loaded"] + sum(rejected_counts) != line_counts["given"]:
            raise ConstraintViolation(
                f"The lines of {name} do not add up: {dict(line_counts)}"
            )
        summary.append((name, line_counts["loaded"], *rejected_counts))
    return summary


def require_row_counts(tables: Tables, expected: dict[str, int]) -> None:
    """Raise ``ConstraintViolation`` unless the tables have the expected row counts."""
    mismatches = reconcile_counts(tables, expected).where("NOT ok").collect()
    if mismatches:
        messages = [
            f"{row.table_name} has {row.actual} rows, not {row.expected}"
            for row in mismatches
        ]
        raise ConstraintViolation("; ".join(sorted(messages)))


def create_tables(store: Store, *models: Model) -> None:
    """Create any missing model tables as empty tables with their declared schemas."""
    tables = [table for model in models for table in model.tables]
    if missing := [table for table in tables if table.name not in store.files]:
        with store.change() as draft:
            for table in missing:
                _create_table(draft, table)


def refresh_model(
    store: Store, model: Model, load_time: datetime | None = None
) -> DataFrame:
    """Atomically overwrite all of a model's tables with the data in ``load_rows``."""
    with store.change() as draft:
        return load_tables(draft, model, model.names, load_time)


def _load_and_register(
    store: Store, target: str | None, model: Model, load_time: datetime | None
) -> DataFrame:
    """Refresh the model and register its tables under any catalog names not already in use.

    Registration requires an explicit ``target``, so that trial loads do not take the names.
    """
    summary_df = refresh_model(store, model, load_time)
    if target:
        store.offer_names()
    return summary_df


def load_if_missing(
    store: Store, model: Model, load_time: datetime | None = None
) -> Store:
    if any(name not in store.files for name in model.names):
        refresh_model(store, model, load_time)
    return store


def require_model(store: Store, model: Model) -> Store:
    if missing := [name for name in model.names if name not in store.files]:
        missing_names = ", ".join(missing)
        raise ValueError(
            f"Load the {model.name} model first; {store.root} lacks {missing_names}"
        )
    return store


def open_model(spark: SparkSession, target: str, model: Model) -> Store:
    """Open a loaded model's store as a source for any job, with no fallback to other data."""
    return require_model(Store(spark, target), model)


def load_expense_model(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    load_time: datetime | None = None,
) -> DataFrame:
    """Build the four expense tables from raw lines and return loaded and rejected counts.

    This is an initial load: it fails if any table already contains rows. With a ``target``, tables
    are registered in the session catalog, e.g. as ``expense.report``, unless the names are in use.
    """
    store = open_store(spark, source, target)
    create_tables(store, EXPENSE_MODEL)
    require_row_counts(store, dict.fromkeys(EXPENSE_MODEL.names, 0))
    summary_df = _load_and_register(store, target, EXPENSE_MODEL, load_time)
    amounts_df = union_all(
        store[table.name]
        .select(lit(table.name), total(field.name))
        .toDF("table_name", "amount")
        for table in EXPENSE_MODEL.tables
        for field in table.fields
        if field.kind is Kind.MONEY
    )
    return summary_df.join(amounts_df, "table_name", "left").selectExpr(
        "table_name",
        "0L AS rows_before",
        "loaded",
        *REJECTION_GROUPS,
        "amount AS amount_total",
    )


def refresh_expense_model(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    load_time: datetime | None = None,
) -> DataFrame:
    """Rebuild the four expense tables from raw lines, overwriting any existing data."""
    return _load_and_register(
        open_store(spark, source, target), target, EXPENSE_MODEL, load_time
    )


def refresh_camp_model(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    load_time: datetime | None = None,
) -> DataFrame:
    """Rebuild the nineteen camp tables from raw lines and return loaded and rejected counts."""
    return _load_and_register(
        open_store(spark, source, target), target, CAMP_MODEL, load_time
    )


def load_dry_run(
    spark: SparkSession, source: Source, load_time: datetime | None = None
) -> DataFrame:
    """Return the raw lines that loading both models would reject, without publishing any tables.

    Only the lines' keys are written to scratch storage, never their other values.
    """
    lines = open_tables(spark, source)["load_rows"]
    return validate_lines(lines, MODELS, load_time, keys_only=True).refusals()
