"""Compute hierarchical empirical Bayes priors using only grouped sums."""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, expr, lit

from tallyhouse.operators.joins import HotKeys, union_all
from tallyhouse.sources.folders import materialize

# Bounds on the strength of the prior that a group inherits, as a pseudo-count of rows.
MIN_STRENGTH = 2.0
MAX_STRENGTH = 1e6


def with_group_priors(
    df: DataFrame, levels: Sequence[str], num_classes: int, id_col: str
) -> DataFrame:
    """Add a ``prior`` column with each row's expected class distribution, given its groups.

    ``shares`` holds each row's ``num_classes`` class probabilities. ``levels`` lists the non-null
    string columns that define the group hierarchy, coarsest first. Starting from the whole table,
    each level applies a Dirichlet update to its parent's prior, so small groups shrink toward
    their parent while large groups are dominated by their own data. Each level's shrinkage is
    estimated from its between-group variance. To avoid double counting, each level excludes the
    row's subgroup at the next level, and the last level excludes the row itself.

    ``df`` is scanned more than once. Only three statistics per level are collected to the driver.
    """
    sums = array(*[F.sum(col("sums")[index]) for index in range(num_classes)]).alias(
        "sums"
    )
    agg_exprs = [F.sum("n").alias("n"), sums, F.sum(col("n") ** 2).alias("crowding")]
    row_stats = df.selectExpr(*levels, "1D AS n", "shares AS sums", "1D AS crowding")

    rollups = [row_stats]
    for depth in range(len(levels), -1, -1):
        rollups.insert(
            0, materialize(rollups[0].groupBy(*levels[:depth]).agg(*agg_exprs))
        )
    strengths = [num_classes, *_estimate_prior_strengths(rollups)]

    lineage_df = rollups[0].selectExpr("array(struct(n, sums)) AS lineage")
    for depth, rollup in enumerate(rollups[1:-1]):
        if depth:
            rollup = HotKeys(rollup, levels[:depth], levels[depth]).lookup(lineage_df)
        else:
            rollup = rollup.withColumn("lineage", lineage_df.scalar())
        lineage_df = rollup.selectExpr(
            *levels[: depth + 1], "array_append(lineage, struct(n, sums)) AS lineage"
        )

    prior = f"1D / {num_classes}"
    for depth, strength in enumerate(strengths):
        group = f"lineage[{depth}]"
        child = f"lineage[{depth + 1}]"
        observed = f"greatest({group}.sums[i] - {child}.sums[i], 0)"
        prior = f"({observed} + {strength}D * {prior}) / ({group}.n - {child}.n + {strength}D)"
    return (
        HotKeys(df, levels, id_col)
        .lookup(lineage_df)
        .withColumn(
            "lineage", expr("array_append(lineage, struct(1D AS n, shares AS sums))")
        )
        .withColumn("prior", expr(f"transform(shares, (share, i) -> {prior})"))
        .drop("lineage")
    )


def _estimate_prior_strengths(rollups: Sequence[DataFrame]) -> list[float]:
    """Estimate each level's within- to between-group variance ratio by the method of moments."""
    squares = "aggregate(sums, 0D, (total, value) -> total + value * value) / n"
    moments = (
        union_all(
            rollup.withColumn("depth", lit(depth))
            for depth, rollup in enumerate(rollups)
        )
        .where("n > 0")
        .groupBy("depth")
        .agg(
            count("*").alias("groups"),
            expr(f"sum({squares}) AS squares"),
            expr("sum(crowding / n) AS crowding"),
        )
        .collect()
    )
    if not moments:
        return [MAX_STRENGTH] * (len(rollups) - 2)
    *levels, row_level = sorted(moments)

    strengths = []
    for parent, level in pairwise(levels):
        within_var = (row_level.squares - level.squares) / max(
            row_level.groups - level.groups, 1
        )
        excess = (
            level.squares - parent.squares - (level.groups - parent.groups) * within_var
        )
        if excess > 1e-9 and parent.groups < level.groups < row_level.groups:
            between_var = excess / (row_level.groups - parent.crowding)
            strengths.append(
                min(max(within_var / between_var, MIN_STRENGTH), MAX_STRENGTH)
            )
        else:
            strengths.append(MAX_STRENGTH)
    return strengths
