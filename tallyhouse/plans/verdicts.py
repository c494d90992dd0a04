"""Validate each raw line against all constraints of its model to decide whether it loads.

Lines are converted once and materialized, partitioned by table. After that only their keys are
read, in a few passes shared across tables. Parents are validated first, so that rejections cascade
to dependent rows, and each pass materializes only its rejections.
"""

from collections import defaultdict
from collections.abc import Callable, Collection, Iterable, Sequence
from dataclasses import dataclass
from datetime import datetime
from itertools import chain, starmap

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count, expr, lit

from tallyhouse.functions.clock import resolve_run_time
from tallyhouse.functions.text import normalise_text
from tallyhouse.model import Model, Table
from tallyhouse.model.spec import group_by_dependency_level
from tallyhouse.operators.joins import lookup, union_all
from tallyhouse.plans.raw_lines import (
    restore_raw_lines,
    convert_lines,
    filter_model_lines,
)
from tallyhouse.sources import Tables
from tallyhouse.sources.folders import materialize, materialize_partitioned

# Maps each unique key of a converted line to the Table attribute that lists its columns.
_KEY_CHECKS = {"key": "supplied_key", "slot": "unique"}


@dataclass(frozen=True)
class ValidationResult:
    """Converted ``lines`` and their ``clashes``: otherwise valid lines that fail a key constraint.

    The ``folder`` partition column holds the table name, or null if the line failed conversion.
    """

    models: Sequence[Model]
    lines: DataFrame
    clashes: DataFrame

    def accepted(self, table: Table) -> DataFrame:
        """Return the ``line_id`` and typed columns of a table's accepted lines."""
        columns = [
            f"CAST(values[{index}] AS {field.spark_type}) AS {field.name}"
            for index, field in enumerate(table.supplied_fields)
        ]
        valid_lines = _exclude_rejected(
            _filter_by_folder(self.lines, [table.name]),
            _filter_by_folder(self.clashes, [table.name]),
        )
        return valid_lines.selectExpr("line_id", *columns)

    def refusals(self) -> DataFrame:
        """Return ``line_id``, ``model_name``, ``table_name`` and ``reason`` for rejected lines."""
        return self._refused().select("line_id", "model_name", "table_name", "reason")

    def reasons(self) -> DataFrame:
        """Return every line's ``line_id``, ``table_name`` and ``reason`` (null if accepted)."""
        violations = self.clashes.selectExpr("line_id", "reason AS clash")
        validated_lines = self.lines.join(violations, "line_id", "left")
        return validated_lines.selectExpr(
            "line_id", "table_name", "coalesce(reason, clash) AS reason"
        )

    def quarantine(self) -> DataFrame:
        """Return the rejected lines in their raw form, with their ``reason``."""
        return restore_raw_lines(self._refused(), self.models)

    def _refused(self) -> DataFrame:
        violating_lines = self.lines.drop("reason").join(
            self.clashes.drop("folder"), "line_id"
        )
        return self.lines.where("folder IS NULL").unionByName(violating_lines)


def validate_lines(
    lines: DataFrame,
    models: Sequence[Model],
    load_time: datetime | None = None,
    stored: Tables | None = None,
    keys_only: bool = False,
    on_judged: Callable[[Table, ValidationResult], None] | None = None,
) -> ValidationResult:
    """Validate lines for insertion into the ``stored`` tables, or into empty tables by default.

    With ``keys_only``, non-key values are never written and only rejections can be queried.
    ``on_judged`` is called for each table with convertible lines, as soon as its results are final.
    """
    converted = convert_lines(lines, models, resolve_run_time(load_time))
    if keys_only:
        converted = converted.drop("values", "column_names", "spelt")
    partition_col = expr("IF(reason IS NULL, table_name, NULL)")
    lines, present_tables = materialize_partitioned(
        converted.withColumn("folder", partition_col), "folder"
    )
    tables_by_name = {table.name: table for model in models for table in model.tables}

    def get_stored_keys(names: Iterable[str], key_attr: str) -> list[DataFrame]:
        keys = []
        for name in sorted(set(names) & set(stored or ())):
            parts = [
                normalise_text(col(part).cast("string"))
                for part in getattr(tables_by_name[name], key_attr)
            ]
            keys.append(stored[name].select(array(lit(name), *parts).alias("key")))
        return keys

    pass_results: list[tuple[set[str], DataFrame]] = []
    empty_violations = lines.select("line_id", "folder", "reason").limit(0)

    def get_violations(names: Collection[str]) -> DataFrame:
        violations = [
            rejected
            for checked_tables, rejected in pass_results
            if checked_tables.intersection(names)
        ]
        return (
            _filter_by_folder(union_all(violations), names)
            if violations
            else empty_violations
        )

    def get_remaining_lines(names: Collection[str]) -> DataFrame:
        return _exclude_rejected(_filter_by_folder(lines, names), get_violations(names))

    def run_check(check: str, names: Sequence[str]) -> DataFrame:
        if check in _KEY_CHECKS:
            return _find_duplicates(
                get_remaining_lines(names),
                check,
                get_stored_keys(names, _KEY_CHECKS[check]),
            )
        parents = {
            field.parent
            for name in names
            for field in tables_by_name[name].foreign_keys
        }
        batch_keys = get_remaining_lines(parents).select("key")
        return _orphans(
            get_remaining_lines(names), batch_keys, get_stored_keys(parents, "key")
        )

    for checks, finished_tables in _passes(
        table for name, table in tables_by_name.items() if name in present_tables
    ):
        if checks:
            rejected = materialize(union_all(starmap(run_check, checks.items())))
            pass_results.append((set(chain(*checks.values())), rejected))
        if finished_tables and on_judged:
            result = ValidationResult(models, lines, get_violations(finished_tables))
            for name in finished_tables:
                on_judged(tables_by_name[name], result)
    return ValidationResult(models, lines, get_violations(tables_by_name))


def _passes(tables: Iterable[Table]) -> list[tuple[dict[str, list[str]], list[str]]]:
    """Return, for each validation pass, the tables per check and the tables it finishes.

    Child tables wait only for checks that can remove a parent key. The duplicate primary key
    check cannot, because it keeps one line per key.
    """
    checks_by_pass = defaultdict(dict)
    finished_by_pass = defaultdict(list)
    keys_ready_at = {}
    for table in chain(*group_by_dependency_level(tables)):
        table_checks = ["orphan"] if table.foreign_keys else []
        table_checks += [
            check for check, key_attr in _KEY_CHECKS.items() if getattr(table, key_attr)
        ]
        first_pass = max(
            (keys_ready_at.get(field.parent, 0) for field in table.foreign_keys),
            default=0,
        )
        for pass_index, check in enumerate(table_checks, first_pass):
            checks_by_pass[pass_index].setdefault(check, []).append(table.name)
            if check != "key":
                keys_ready_at[table.name] = pass_index + 1
        finished_by_pass[first_pass + max(len(table_checks) - 1, 0)].append(table.name)
    return [
        (checks_by_pass[pass_index], finished_by_pass[pass_index])
        for pass_index in range(max(finished_by_pass, default=-1) + 1)
    ]


def get_model_tables(tables: Tables, model: Model, names: Sequence[str]) -> Tables:
    """Return ``tables`` if the model is loaded, otherwise build the named tables from raw lines."""
    if all(name in tables for name in model.names):
        return tables
    result = validate_lines(
        filter_model_lines(tables["load_rows"], model, *names), [model]
    )
    return {name: result.accepted(model[name]).drop("line_id") for name in names}


def _filter_by_folder(lines: DataFrame, names: Iterable[str]) -> DataFrame:
    return lines.where(col("folder").isin(sorted(names)))


def _exclude_rejected(lines: DataFrame, rejected: DataFrame) -> DataFrame:
    return lines.join(rejected, "line_id", "left_anti")


def _find_existing_keys(
    stored: Sequence[DataFrame], lookup_keys: DataFrame
) -> list[DataFrame]:
    """Semi-join stored keys to ``lookup_keys``, so a small batch never shuffles a large table."""
    if not stored:
        return []
    return [
        union_all(stored).join(lookup_keys.select("key").distinct(), "key", "left_semi")
    ]


def _orphans(
    lines: DataFrame, batch_keys: DataFrame, stored: Sequence[DataFrame]
) -> DataFrame:
    foreign_keys = lines.selectExpr("line_id", "folder", "explode(needs) AS key")
    foreign_keys = foreign_keys.where("key[1] IS NOT NULL")
    unmatched = lookup(
        foreign_keys,
        union_all([batch_keys, *_find_existing_keys(stored, foreign_keys)]),
        "key",
        "left_anti",
    )
    return unmatched.selectExpr("line_id", "folder", "'orphan' AS reason").distinct()


def _find_duplicates(
    lines: DataFrame, column: str, stored: Sequence[DataFrame]
) -> DataFrame:
    """Find lines whose key is stored or on an earlier line. Only duplicate keys are joined back."""
    keys = lines.selectExpr("line_id", "folder", f"{column} AS key")
    duplicate_keys = (
        union_all([keys, *_find_existing_keys(stored, keys)])
        .groupBy("key")
        .agg(expr("min(struct(line_id)).line_id AS holder"), count("*").alias("copies"))
        .where("copies > 1")
    )
    duplicate_lines = lookup(keys, duplicate_keys, "key").where(
        "line_id IS DISTINCT FROM holder"
    )
    return duplicate_lines.selectExpr(
        "line_id", "folder", f"'duplicate_{column}' AS reason"
    )
