"""Approximate aggregations that use fixed-size sketches to avoid a full shuffle."""

from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    spark_partition_id,
)

from tallyhouse.expenses.claims import with_normalised_category_and_currency
from tallyhouse.functions.clock import truncate_to_month
from tallyhouse.functions.money import convert_to_usd
from tallyhouse.functions.sketches import (
    DISTINCT_SKETCH_BITS,
    FREQUENCY_COUNTERS,
    QUANTILE_ACCURACY,
)
from tallyhouse.functions.text import normalise_text
from tallyhouse.operators.joins import lookup
from tallyhouse.sources import Source, open_tables

# Per-task frequency sketches are pre-merged into this many groups, so no task merges them all.
MERGE_GROUPS = 256


def approx_distinct_claimants(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the distinct claimant count for each category, per month and overall.

    The overall estimate comes from the union of the monthly HyperLogLog sketches.
    """
    tables = open_tables(spark, source)
    reports = tables["expense_reports"].where("employee_id IS NOT NULL")
    return (
        lookup(
            reports,
            with_normalised_category_and_currency(tables["expenses"]),
            "expense_id",
        )
        .groupBy("category", truncate_to_month("creation_date").alias("month"))
        .agg(
            count("*").alias("reports"),
            hll_sketch_agg("employee_id", DISTINCT_SKETCH_BITS).alias("sketch"),
        )
        .withColumn(
            "period", expr("explode(array(date_format(month, 'yyyy-MM'), 'all'))")
        )
        .groupBy("category", "period")
        .agg(
            F.sum("reports").alias("reports"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("claimants"),
        )
    )


def approx_amount_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the p50, p90 and p99 USD amounts per category, for setting spending limits."""
    amount_usd = convert_to_usd().cast("double")
    quantiles = percentile_approx(amount_usd, [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (
        with_normalised_category_and_currency(open_tables(spark, source)["expenses"])
        .groupBy("category")
        .agg(count("*").alias("expenses"), quantiles.alias("q"))
        .selectExpr("category", "expenses", "q[0] AS p50", "q[1] AS p90", "q[2] AS p99")
    )


def approx_frequent_purposes(
    spark: SparkSession, source: Source, min_support: float = 0.005
) -> DataFrame:
    """Find purposes on at least a ``min_support`` fraction of reports, with estimated counts.

    The threshold is lowered by 10%, more than the sketch's error bound, to avoid false negatives.
    """
    threshold = 0.9 * min_support
    num_counters = max(FREQUENCY_COUNTERS, ceil(50 / min_support))
    sketches = (
        open_tables(spark, source)["expense_reports"]
        .select(normalise_text("report_purpose").alias("purpose"))
        .groupBy(spark_partition_id() % MERGE_GROUPS)
        .agg(
            expr(f"approx_top_k_accumulate(purpose, {num_counters}) AS sketch"),
            count("*").alias("n"),
        )
    )
    return (
        # Group by a constant so that empty input yields no rows instead of an invalid sketch.
        sketches.groupBy(lit("all"))
        .agg(
            expr(f"approx_top_k_combine(sketch, {num_counters}) AS sketch"),
            F.sum("n").alias("n"),
        )
        .selectExpr(
            "n", f"inline(approx_top_k_estimate(sketch, {ceil(2 / threshold)}))"
        )
        .where(col("count") >= col("n") * threshold)
        .selectExpr("item AS purpose", "count AS reports")
    )
