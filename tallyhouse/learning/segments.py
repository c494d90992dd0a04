"""Segment employees by the kinds of expenses they claim."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    count,
    desc,
    expr,
    lit,
    map_from_arrays,
)

from tallyhouse.expenses.claims import with_normalised_category_and_currency
from tallyhouse.operators.joins import lookup
from tallyhouse.sources import Source, Tables, open_store
from tallyhouse.sources.folders import materialize


def segment_employees(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    segments: int = 5,
    categories: int = 20,
    min_reports: int = 5,
) -> DataFrame:
    """Cluster employees with k-means on their share of reports in each of the top categories.

    Writes ``employee_segments``, and ``segment_profiles`` with each segment's size and mean
    shares. Employees with fewer than ``min_reports`` have no meaningful profile and are excluded.
    """
    store = open_store(spark, source, target)
    usage = materialize(_count_category_usage(store))
    category_counts = usage.groupBy("category").agg(F.sum("count").alias("reports"))
    top_categories = category_counts.orderBy(desc("reports"), "category").take(
        categories
    )
    category_names = lit([row.category for row in top_categories]).cast("array<string>")
    category_indices = range(len(top_categories))

    shares_sql = ", ".join(
        f"sum(IF(place = {i}, count, 0)) / sum(count)" for i in category_indices
    )
    profiles = materialize(
        usage.withColumn("place", array_position(category_names, col("category")) - 1)
        .groupBy("employee_id")
        .agg(
            F.sum("count").alias("reports"),
            expr(f"array({shares_sql})").cast("array<double>").alias("profile"),
        )
        .where(col("reports") >= min_reports)
    )
    if profiles.isEmpty():
        assignments = profiles.withColumn("segment", lit(0))
    else:
        features = profiles.withColumn("features", array_to_vector("profile"))
        kmeans = KMeans(
            k=segments, seed=1, maxIter=50, tol=1e-3, predictionCol="segment"
        )
        assignments = kmeans.fit(features).transform(features)

    mean_shares = expr(
        f"array({', '.join(f'avg(profile[{i}])' for i in category_indices)})"
    )
    summary = assignments.groupBy("segment").agg(
        count("*").alias("employees"),
        map_from_arrays(category_names, mean_shares.cast("array<double>")).alias(
            "mean_profile"
        ),
    )
    with store.change() as txn:
        txn.replace(
            "employee_segments", assignments.select("employee_id", "reports", "segment")
        )
        txn.replace("segment_profiles", summary)
    return store["employee_segments"]


def _count_category_usage(tables: Tables) -> DataFrame:
    """Return the report ``count`` per employee and category, for known employees only."""
    claims = lookup(
        tables["expense_reports"],
        with_normalised_category_and_currency(tables["expenses"]),
        "expense_id",
    )
    usage = claims.groupBy("employee_id", "category").count()
    return lookup(usage, tables["employees"], "employee_id", "left_semi")
