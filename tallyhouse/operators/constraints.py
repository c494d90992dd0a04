"""Constraint validation jobs: each check returns the rows or keys that violate it.

Parquet does not enforce constraints, so rules are declared as data and validated against any named
tables. String comparisons in rule conditions ignore case and trailing spaces.
"""

from collections import defaultdict
from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    create_map,
    expr,
    isnotnull,
    lit,
    struct,
)

from tallyhouse.errors import ConstraintViolation
from tallyhouse.functions.labels import explode_labels
from tallyhouse.functions.text import normalise_for_comparison, with_conditions
from tallyhouse.model import Kind, Model, Table
from tallyhouse.operators.existence import check_non_empty
from tallyhouse.operators.joins import lookup, union_all
from tallyhouse.operators.key_batches import materialise_key_batch
from tallyhouse.sources import Tables
from tallyhouse.sources.tables import literal_table

# Valid ranges for the kinds whose Spark type also allows out-of-range values.
_RANGES = {Kind.TINYINT: (0, 255), Kind.TIME: (0, 86399)}


@dataclass(frozen=True)
class Check:
    """Row-level constraint, violated when the SQL condition ``broken_if`` is true; null passes."""

    table: str
    name: str
    broken_if: str


@dataclass(frozen=True)
class Unique:
    """Unique constraint on ``columns``. Nulls compare equal, and text is normalised first."""

    table: str
    name: str
    columns: tuple[str, ...]


@dataclass(frozen=True)
class ParentTable:
    """The table and ``key`` that a foreign key references, optionally filtered by ``where``."""

    table: str
    key: str
    where: str = "true"

    def keys(self, tables: Tables) -> DataFrame:
        df = with_conditions(tables[self.table], _is_parent=self.where)
        return df.where("_is_parent").select(self.key)


@dataclass(frozen=True)
class ForeignKey:
    """Foreign key constraint: each non-null ``column`` value must match a key in ``parents``."""

    table: str
    name: str
    column: str
    parents: ParentTable


Rule = Check | Unique | ForeignKey


def required(table: str, column: str, name: str | None = None) -> Check:
    return Check(table, name or f"{column}_required", f"{column} IS NULL")


def max_width_check(
    table: str, column: str, max_width: int, name: str | None = None
) -> Check:
    return Check(
        table,
        name or f"{column}_width_{max_width}",
        f"length(rtrim({column})) > {max_width}",
    )


def within(
    table: str, column: str, low: int, high: int, name: str | None = None
) -> Check:
    return Check(
        table, name or f"{column}_range", f"{column} NOT BETWEEN {low} AND {high}"
    )


def declared_checks(table_def: Table, table: str | None = None) -> list[Check]:
    """Build the not-null, width and range checks of a table definition, applied to ``table``."""
    table = table or table_def.name
    checks = []
    for field in table_def.fields:
        if field.required:
            checks.append(required(table, field.name))
        if field.is_text:
            checks.append(max_width_check(table, field.name, field.width))
        if field.kind in _RANGES:
            checks.append(within(table, field.name, *_RANGES[field.kind]))
    return checks


def declared_keys(table_def: Table, table: str | None = None) -> list[Unique]:
    table = table or table_def.name
    keys = {"primary_key": table_def.key, "unique_key": table_def.unique}
    return [Unique(table, name, columns) for name, columns in keys.items() if columns]


def declared_foreign_keys(model: Model, table_def: Table) -> list[ForeignKey]:
    return [
        ForeignKey(
            table_def.name,
            f"{field.name}_exists",
            field.name,
            ParentTable(field.parent, model[field.parent].key[0]),
        )
        for field in table_def.foreign_keys
    ]


def _with_violation_flags(
    df: DataFrame, checks: Iterable[Check]
) -> tuple[DataFrame, dict[Check, str]]:
    """Add a violation flag per check. Return the DataFrame and each check's flag column name."""
    flag_columns = {check: f"_breaks_{index}" for index, check in enumerate(checks)}
    return (
        with_conditions(
            df, **{flag_columns[check]: check.broken_if for check in flag_columns}
        ),
        flag_columns,
    )


def find_check_violations(df: DataFrame, checks: Iterable[Check]) -> DataFrame:
    """Return each row once per failed check, named in ``rule``. Uses one scan and no shuffle."""
    flagged_df, flag_columns = _with_violation_flags(df, checks)
    labelled_df = explode_labels(
        flagged_df, "rule", {check.name: flag_columns[check] for check in flag_columns}
    )
    return labelled_df.drop(*flag_columns.values())


def count_check_results(df: DataFrame, checks: Iterable[Check]) -> DataFrame:
    """Count each check's non-null results (``checked``) and ``violations`` in a single scan."""
    flagged_df, flag_columns = _with_violation_flags(df, checks)
    result_structs = [
        struct(
            *_rule_label_columns(check),
            count(flag).alias("checked"),
            count_if(flag).alias("violations"),
        )
        for check, flag in flag_columns.items()
    ]
    return flagged_df.select(array(*result_structs).alias("outcomes")).selectExpr(
        "inline(outcomes)"
    )


def _rule_label_columns(rule: Rule) -> list[Column]:
    return [lit(rule.table).alias("table_name"), lit(rule.name).alias("rule")]


def find_duplicate_keys(
    df: DataFrame, columns: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return the duplicate keys with their row count (``copies``) and any extra aggregates."""
    grouped = df.groupBy(
        [normalise_for_comparison(df, name).alias(name) for name in columns]
    )
    return grouped.agg(count("*").alias("copies"), *aggregates).where("copies > 1")


def find_orphans(df: DataFrame, column: str, parent_keys_df: DataFrame) -> DataFrame:
    """Return the rows whose non-null ``column`` has no matching parent key."""
    non_null_df = df.where(isnotnull(column))
    return lookup(non_null_df, parent_keys_df.toDF(column), column, "left_anti")


def flag_orphans(
    df: DataFrame, column: str, parent_keys_df: DataFrame, flag_column: str
) -> DataFrame:
    """Flag the rows whose non-null ``column`` has no parent. The parent keys must be distinct."""
    lookup_df = parent_keys_df.toDF(column).withColumn(flag_column, lit(False))
    is_orphan = expr(f"coalesce({flag_column}, {column} IS NOT NULL)")
    return lookup(df, lookup_df, column, "left").withColumn(flag_column, is_orphan)


def count_references(parents: DataFrame, key: str, **child_dfs: DataFrame) -> DataFrame:
    """Add each parent's reference count from every single-column DataFrame of child keys.

    A referenced parent cannot be deleted. All children are counted in one aggregation, and rows
    that reference other parents are filtered out before it (see ``materialise_key_batch``).
    """
    tagged_df = union_all(
        child_df.toDF(key).withColumn("referrer", lit(index))
        for index, child_df in enumerate(child_dfs.values())
    )
    counts_df = tagged_df.groupBy(key).agg(
        *[
            expr(f"count_if(referrer = {index}) AS `{name}`")
            for index, name in enumerate(child_dfs)
        ]
    )
    parent_counts_df = counts_df.join(
        materialise_key_batch(parents.select(key)), key, "left_semi"
    )
    return parents.join(parent_counts_df, key, "left").fillna(
        0, [f"`{name}`" for name in child_dfs]
    )


def audit(tables: Tables, rules: Iterable[Rule]) -> DataFrame:
    """Return the number of violating rows for each rule, including rules with no violations.

    All row-level checks on a table share one scan.
    """
    checks_by_table: dict[str, list[Check]] = defaultdict(list)
    results = []
    for rule in rules:
        if isinstance(rule, Check):
            checks_by_table[rule.table].append(rule)
        else:
            results.append(
                _count_key_violations(tables, rule).select(
                    *_rule_label_columns(rule), "violations"
                )
            )
    for table, table_checks in checks_by_table.items():
        results.append(count_check_results(tables[table], table_checks).drop("checked"))
    return union_all(results)


def _count_key_violations(tables: Tables, rule: Unique | ForeignKey) -> DataFrame:
    df = tables[rule.table]
    if isinstance(rule, Unique):
        return find_duplicate_keys(df, rule.columns).selectExpr(
            "zeroifnull(sum(copies)) AS violations"
        )
    orphans_df = find_orphans(
        df.groupBy(rule.column).count(), rule.column, rule.parents.keys(tables)
    )
    return orphans_df.selectExpr("zeroifnull(sum(count)) AS violations")


def detect_violations(tables: Tables, rules: Iterable[Rule]) -> DataFrame:
    """Report whether any violation exists (``is_present``) for each ``table_name`` and ``rule``.

    Unlike ``audit``, this does not count, so row-level checks stop at each task's first violation.
    """

    def find_violations(rule: Rule) -> DataFrame:
        df = tables[rule.table]
        if isinstance(rule, Check):
            return with_conditions(df, _breaks=rule.broken_if).where("_breaks")
        if isinstance(rule, Unique):
            return find_duplicate_keys(df, rule.columns)
        return find_orphans(
            df.select(rule.column), rule.column, rule.parents.keys(tables)
        )

    violations_by_rule = {
        (rule.table, rule.name): find_violations(rule) for rule in rules
    }
    return check_non_empty(violations_by_rule, ["table_name", "rule"])


def enforce_constraints(tables: Tables, rules: Sequence[Rule]) -> None:
    """Raise ``ConstraintViolation`` if any rule is violated."""
    failed_rules = (
        audit(tables, rules).where("violations > 0").collect() if rules else []
    )
    if failed_rules:
        details = [
            f"{row.table_name}.{row.rule}: {row.violations} rows"
            for row in failed_rules
        ]
        raise ConstraintViolation("; ".join(sorted(details)))


def row_counts(tables: Tables, names: Collection[str]) -> DataFrame:
    """Return the ``row_count`` of each named table (0 if empty), counting all in one stage."""
    tagged_df = union_all(
        tables[name].select(lit(name).alias("table_name")) for name in names
    )
    ones_df = tagged_df.withColumn("n", lit(1))
    zeros_df = literal_table(
        ones_df.sparkSession, [(name, 0) for name in names], "name string, n int"
    )
    return (
        ones_df.union(zeros_df).groupBy("table_name").agg(F.sum("n").alias("row_count"))
    )


def reconcile_counts(tables: Tables, expected: Mapping[str, int]) -> DataFrame:
    """Return each table's ``expected`` and ``actual`` row counts and whether they match."""
    expected_counts = create_map(*map(lit, chain(*expected.items())))
    return (
        row_counts(tables, expected)
        .select("table_name", expected_counts[col("table_name")], "row_count")
        .toDF("table_name", "expected", "actual")
        .withColumn("ok", expr("expected = actual"))
    )
