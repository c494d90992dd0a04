"""Forecast approved spend per cost center."""

from datetime import date

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    add_months,
    array,
    col,
    explode,
    expr,
    greatest,
    lit,
    months_between,
    sequence,
)

from tallyhouse.expenses.spend import aggregate_monthly_spend
from tallyhouse.functions.clock import timestamp_literal
from tallyhouse.learning.saving import CUTOFF
from tallyhouse.sources import Source, open_tables
from tallyhouse.sources.folders import materialize

# A linear trend plus annual and semiannual Fourier terms in t (months since the first forecast
# month), mapped to their ridge penalties. The terms are nearly collinear over a short history, so
# the penalties favour the trend.
TERMS = {
    "t / 12": 0.1,
    **{
        f"{func}(2 * pi() * t / {period})": 25.0
        for period in (12, 6)
        for func in ("sin", "cos")
    },
}

# Lower bound on the squared coefficient of variation of a cost center's monthly spend.
MIN_VARIATION = 0.05

# Each term minus its mean over the cost center's history.
_CENTRED_TERMS = [f"({term} - term_means[{index}])" for index, term in enumerate(TERMS)]


def forecast_cost_center_spend(
    spark: SparkSession,
    source: Source,
    first_month: date = CUTOFF.date(),
    months: int = 3,
) -> DataFrame:
    """Forecast each cost center's spend from ``first_month`` onward, using all earlier reports.

    ``baseline`` is the trailing 12-month average spend. The model estimates a level for each cost
    center from its first month onward, including refunds and zero-spend months. A single cost
    center is too noisy to estimate trend or seasonality, so these are pooled across all cost
    centers, scaled by each one's mean absolute monthly spend. Forecasts are floored at zero.
    """
    tables = open_tables(spark, source)
    first_month = first_month.replace(day=1)
    past_reports = tables["expense_reports"].where(
        col("creation_date") < timestamp_literal(first_month)
    )
    history = aggregate_monthly_spend(past_reports, tables).select(
        "cost_center",
        months_between("month", lit(first_month)).cast("int").alias("t"),
        col("spent").cast("double"),
    )
    stats = materialize(_compute_cost_center_stats(history))
    adjustment = sum(
        expr(term) * slope for term, slope in zip(_CENTRED_TERMS, _fit_slopes(stats))
    )
    return stats.withColumn("t", explode(sequence(lit(0), lit(months - 1)))).select(
        "cost_center",
        add_months(lit(first_month), "t").alias("month"),
        "baseline",
        greatest(col("level") + col("size") * adjustment, lit(0.0)).alias("forecast"),
    )


def _compute_cost_center_stats(history: DataFrame) -> DataFrame:
    """Compute each cost center's monthly ``spend`` map and means over its month range, ``life``."""
    term_means = [
        f"aggregate(life, 0D, (sum, t) -> sum + {term}) / size(life)" for term in TERMS
    ]
    return (
        history.groupBy("cost_center")
        .agg(
            expr("sum(IF(t >= -12, spent, 0)) / 12 AS baseline"),
            expr("sequence(min(t), -1) AS life"),
            expr("map_from_entries(collect_list(struct(t, spent))) AS spend"),
            expr("sum(spent) / -min(t) AS level"),
            expr("sum(abs(spent)) / -min(t) AS size"),
            expr("sum(spent * spent) / -min(t) AS mean_square"),
        )
        .withColumn("term_means", array(*map(expr, term_means)))
    )


def _fit_slopes(stats: DataFrame) -> list[float]:
    """Fit a ridge regression to each month's relative deviation from its cost center's level.

    Cost centers are weighted by inverse relative variance, so that outlier claims and sparse
    histories do not distort the fit, and by the share of their turnover that is spend rather than
    refunds. Only the sums for the normal equations are collected to the driver.
    """
    relative_variance = "(mean_square - level * level) / (size * size)"
    observations = (
        stats.where("size > 0")
        .withColumn("t", explode("life"))
        .selectExpr(
            f"(1 + level / size) / 2 / greatest({relative_variance}, {MIN_VARIATION}) AS weight",
            f"array({', '.join(_CENTRED_TERMS)}, (nvl(try_element_at(spend, t), 0) - level) / size) AS x",
        )
    )
    n_terms = len(TERMS)
    sum_exprs = [
        f"nvl(sum(weight * x[{i}] * x[{j}]), 0)"
        for i, j in np.ndindex(n_terms, n_terms + 1)
    ]
    sums = np.reshape(
        list(observations.selectExpr(*sum_exprs).first()), (n_terms, n_terms + 1)
    )
    return np.linalg.solve(
        sums[:, :n_terms] + np.diag(list(TERMS.values())), sums[:, n_terms]
    ).tolist()
