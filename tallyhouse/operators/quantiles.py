"""Exact quantiles without sorting the groups or holding any of them in one task."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, floor, log1p, signum

from tallyhouse.operators.joins import lookup
from tallyhouse.operators.ordering import running_sum, scan_groups
from tallyhouse.sources.folders import materialize

# Each bin spans about 3% of its values' magnitude, so a group has a few thousand bins at most.
_BINS_PER_LOG = 32


def exact_quantiles(
    rows: DataFrame, group: Sequence[str], value: str, **quantiles: Fraction
) -> DataFrame:
    """Per group, its ``size`` n and for each quantile q the number at position ceil(q * n).

    A first pass counts the values into logarithmic bins, which tells the bin of each quantile. The
    second pass keeps only the rows of those bins, and sorts their distinct values.
    """
    rows = rows.withColumn(
        "bin", floor(signum(value) * log1p(F.abs(value)) * _BINS_PER_LOG)
    )
    so_far = Window.partitionBy(*group).orderBy("bin")
    whole = so_far.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    positions = {
        name: f"(size * {q.numerator} + {q.denominator - 1}) div {q.denominator}"
        for name, q in quantiles.items()
    }
    # Written down, the bins have a known size; if it is small the rows are not shuffled to them.
    wanted_bins = materialize(
        rows.groupBy(*group, "bin")
        .agg(count("*").alias("in_bin"))
        .withColumn("below", F.sum("in_bin").over(so_far) - col("in_bin"))
        .withColumn("size", F.sum("in_bin").over(whole))
        .where(
            " OR ".join(
                f"{place} - below BETWEEN 1 AND in_bin" for place in positions.values()
            )
        )
    )
    frequencies = (
        lookup(rows, wanted_bins, [*group, "bin"], nulls_match=True)
        .groupBy(*group, "bin", "below", "size", value)
        .count()
    )
    picks = [
        expr(f"min({value}) FILTER (WHERE below + rank >= {place}) AS {name}")
        for name, place in positions.items()
    ]
    ranked = scan_groups(
        frequencies, [*group, "bin"], [value], rank=running_sum("count")
    )
    return ranked.groupBy(*group).agg(F.max("size").alias("size"), *picks)
