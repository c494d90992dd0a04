"""Claim approval metrics: turnaround times, ageing and backlog."""

from datetime import date, datetime
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_sub,
    datediff,
    explode,
    expr,
    greatest,
    lit,
    posexplode,
    sequence,
    when,
)

from tallyhouse.expenses.claims import get_cost_centers, with_amount_usd
from tallyhouse.functions.clock import (
    truncate_to_day,
    timestamp_literal,
    seconds_between,
)
from tallyhouse.functions.labels import first_matching_label
from tallyhouse.functions.money import USD_TOTAL_TYPE, total
from tallyhouse.operators.joins import HotKeys, lookup
from tallyhouse.operators.quantiles import exact_quantiles
from tallyhouse.sources import Source, open_tables

STAGES = {
    "approval": ("creation_date", "approve_date"),
    "payment": ("approve_date", "paid_date"),
}
AGE_BANDS = {
    "1-7": "age <= 7",
    "8-30": "age <= 30",
    "31-90": "age <= 90",
    "91+": "age > 90",
}


def approval_turnaround(spark: SparkSession, source: Source) -> DataFrame:
    """Compute exact percentiles of approval and payment durations per cost center.

    A stage is excluded if either timestamp is null or its duration is negative.
    """
    tables = open_tables(spark, source)
    duration_cols = [
        when(col(start) <= col(end), seconds_between(start, end)).alias(stage)
        for stage, (start, end) in STAGES.items()
    ]
    report_durations = tables["expense_reports"].select("employee_id", *duration_cols)
    stage_durations = (
        lookup(report_durations, get_cost_centers(tables), "employee_id")
        .unpivot("cost_center", list(STAGES), "stage", "seconds")
        .where("seconds IS NOT NULL")
    )
    return exact_quantiles(
        stage_durations,
        ["cost_center", "stage"],
        "seconds",
        median_seconds=Fraction(1, 2),
        p90_seconds=Fraction(9, 10),
        max_seconds=Fraction(1),
    ).withColumnRenamed("size", "reports")


def pending_claims_aging(
    spark: SparkSession, source: Source, cutoff: datetime = datetime(2024, 12, 1)
) -> DataFrame:
    """Group the claims that were still unapproved at ``cutoff`` by cost center and age band.

    Skewed expense IDs are salted, and claims are pre-aggregated per employee before the cost
    center join.
    """
    tables = open_tables(spark, source)
    pending = (
        tables["expense_reports"]
        .withColumn("cutoff", timestamp_literal(cutoff))
        .where(
            "creation_date < cutoff AND (approve_date IS NULL OR approve_date >= cutoff)"
        )
    )
    total_usd = total("amount_usd", USD_TOTAL_TYPE).alias("amount_usd")
    return (
        HotKeys(pending, "expense_id", "report_id")
        .lookup(with_amount_usd(tables["expenses"]))
        .withColumn(
            "age", datediff(truncate_to_day("cutoff"), truncate_to_day("creation_date"))
        )
        .groupBy("employee_id", first_matching_label(AGE_BANDS).alias("age_band"))
        .agg(
            count("*").alias("reports"),
            total_usd,
            F.min("creation_date").alias("oldest"),
        )
        .join(get_cost_centers(tables), "employee_id")
        .groupBy("cost_center", "age_band")
        .agg(
            F.sum("reports").alias("reports"),
            total_usd,
            F.min("oldest").alias("oldest_created"),
        )
    )


def daily_claim_backlog(
    spark: SparkSession,
    source: Source,
    first_day: date = date(2023, 1, 1),
    last_day: date = date(2024, 12, 31),
) -> DataFrame:
    """Count the claims awaiting approval at the end of every day, per cost center.

    Each report emits one open event and at most one close event. The backlog is the running total
    of opens minus closes, which avoids exploding a report into one row per open day. Events before
    the range are assigned to the day before ``first_day`` as the opening balance.
    """
    if last_day < first_day:
        raise ValueError("The last day is before the first")
    tables = open_tables(spark, source)
    opening_balance_date = date_sub(lit(first_day), 1)
    end_date = lit(last_day)
    open_date = truncate_to_day("creation_date")
    approve_date = truncate_to_day("approve_date")
    close_date = when(approve_date.isNotNull(), greatest(open_date, approve_date))
    daily_counts = (
        lookup(tables["expense_reports"], get_cost_centers(tables), "employee_id")
        .select(
            "cost_center",
            posexplode(array(open_date, close_date)).alias("closing", "day"),
        )
        .where("day IS NOT NULL")
        .groupBy("cost_center", greatest("day", opening_balance_date).alias("day"))
        .agg(
            expr("count_if(closing = 0) AS opened"),
            expr("count_if(closing = 1) AS closed"),
        )
    )
    date_spine = (
        daily_counts.select("cost_center")
        .distinct()
        .withColumn("day", explode(sequence(opening_balance_date, end_date)))
    )
    day_window = Window.partitionBy("cost_center").orderBy("day")
    return (
        date_spine.join(daily_counts, ["cost_center", "day"], "left")
        .fillna(0, ["opened", "closed"])
        .withColumn("backlog", F.sum(expr("opened - closed")).over(day_window))
        .where(col("day") > opening_balance_date)
    )
