"""Control totals: a row count and a checksum that is independent of row order and partitioning."""

from collections.abc import Collection, Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit

from tallyhouse.errors import ConstraintViolation
from tallyhouse.operators.joins import union_all
from tallyhouse.sources import Draft, Tables
from tallyhouse.sources.layouts import Layout


class ControlTotals(NamedTuple):
    rows: int = 0
    checksum: int = 0


def _row_hash(df: DataFrame) -> Column:
    """Hash each row with its null positions, nested ones included, as Spark's hash skips nulls."""
    hash_inputs = []
    for name, dtype in df.dtypes:
        hash_inputs += [
            f"`{name}` IS NULL",
            f"to_json(`{name}`)" if "<" in dtype else f"`{name}`",
        ]
    return expr(f"xxhash64({', '.join(hash_inputs)})")


def _control_total_aggregates(row_hash: Column) -> list[Column]:
    checksum = coalesce(F.sum(row_hash.cast("decimal(20)")), lit(0))
    return [count("*").alias("rows"), checksum.alias("checksum")]


def compute_control_totals(
    tables: Tables, names: Collection[str]
) -> dict[str, ControlTotals]:
    """Compute the control totals of each named table, reading all of them in one stage."""
    hashes_df = union_all(
        df.select(lit(name).alias("name"), _row_hash(df).alias("hash"))
        for name, df in ((name, tables[name]) for name in names)
    )
    totals = dict.fromkeys(names, ControlTotals())
    for name, *metrics in (
        hashes_df.groupBy("name").agg(*_control_total_aggregates(col("hash"))).collect()
    ):
        totals[name] = ControlTotals(*map(int, metrics))
    return totals


def copy_with_totals(draft: Draft, tables: Tables) -> dict[str, ControlTotals]:
    """Write tables to a draft, computing each table's control totals as part of its write job.

    Each input is read only once. The copies are not shuffled, so a task that is retried after
    executor loss is still counted once.
    """
    observations = {name: Observation() for name in tables}
    for name, df in tables.items():
        observed_df = df.observe(
            observations[name], *_control_total_aggregates(_row_hash(df))
        )
        draft.replace(name, observed_df, Layout())
    draft.finish()
    return {
        name: ControlTotals(
            **{metric: int(value) for metric, value in observation.get.items()}
        )
        for name, observation in observations.items()
    }


def verify_control_totals(
    tables: Tables, expected: Mapping[str, ControlTotals]
) -> dict[str, ControlTotals]:
    """Return the control totals. Raise ``ConstraintViolation`` if they differ from ``expected``."""
    totals = compute_control_totals(tables, expected)
    mismatches = []
    for name, actual in totals.items():
        if actual.rows != expected[name].rows:
            mismatches.append(
                f"{name} has {actual.rows} rows, not {expected[name].rows}"
            )
        elif actual != expected[name]:
            mismatches.append(f"{name} has other values than were written to it")
    if mismatches:
        raise ConstraintViolation("; ".join(mismatches))
    return totals
