"""Spend reports by cost center, category, month, employee and currency."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    expr,
    lag,
    lead,
    row_number,
    zeroifnull,
)

from tallyhouse.expenses.claims import (
    get_approved_claims,
    get_budgets,
    with_normalised_category_and_currency,
    to_claims,
    get_cost_centers,
    with_amount_usd,
)
from tallyhouse.functions.clock import timestamp_literal, truncate_to_month
from tallyhouse.functions.labels import first_matching_label
from tallyhouse.functions.money import (
    USD_TOTAL_TYPE,
    TOTAL_TYPE,
    has_rate,
    convert_to_usd,
    total,
    sum_or_zero,
)
from tallyhouse.operators.joins import lookup, union_all
from tallyhouse.sources import Source, Tables, open_tables


def spend_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Report approved spend by cost center and category, with both subtotals and a grand total.

    The cube runs on pre-aggregated totals, so the report rows are aggregated only once.
    """
    tables = open_tables(spark, source)
    expenses = with_amount_usd(
        with_normalised_category_and_currency(tables["expenses"])
    )
    approved = lookup(
        get_approved_claims(tables["expense_reports"]), expenses, "expense_id"
    )
    sum_exprs = (
        total("amount_usd", USD_TOTAL_TYPE).alias("amount_usd"),
        total("reimbursement").alias("reimbursement"),
    )
    level_sql = (
        "array('both', 'cost_center', 'category', 'total')[int(grouping_id())] AS level"
    )
    return (
        lookup(approved, get_cost_centers(tables), "employee_id")
        .groupBy("cost_center", "category")
        .agg(count("*").alias("reports"), *sum_exprs)
        .cube("cost_center", "category")
        .agg(expr(level_sql), F.sum("reports").alias("reports"), *sum_exprs)
        .selectExpr(
            "level",
            "cost_center",
            "category",
            "reports",
            "amount_usd AS claimed_usd",
            "reimbursement AS reimbursed",
        )
    )


def aggregate_monthly_spend(reports: DataFrame, tables: Tables) -> DataFrame:
    """Sum approved spend by cost center and month, omitting months with no approved report."""
    return (
        lookup(get_approved_claims(reports), get_cost_centers(tables), "employee_id")
        .groupBy("cost_center", truncate_to_month("creation_date").alias("month"))
        .agg(sum_or_zero("reimbursement").alias("spent"))
    )


def monthly_spend_trend(spark: SparkSession, source: Source) -> DataFrame:
    """Report monthly approved spend per cost center, with its change and year-to-date total.

    Gaps between a cost center's first and last month are filled with zero. The window functions
    run on pre-aggregated data with one row per month.
    """
    tables = open_tables(spark, source)
    month_window = Window.partitionBy("cost_center").orderBy("month")
    ytd_window = Window.partitionBy("cost_center", F.year("month")).orderBy("month")
    months_sql = (
        "sequence(month, coalesce(add_months(next_month, -1), month), INTERVAL 1 MONTH)"
    )
    return (
        aggregate_monthly_spend(tables["expense_reports"], tables)
        .withColumn("next_month", lead("month").over(month_window))
        .selectExpr(
            "cost_center", "spent", f"posexplode({months_sql}) AS (months_since, month)"
        )
        .selectExpr("cost_center", "month", "IF(months_since = 0, spent, 0) AS spent")
        .withColumn(
            "spent_change",
            (col("spent") - lag("spent").over(month_window)).cast(TOTAL_TYPE),
        )
        .withColumn("year_to_date", F.sum("spent").over(ytd_window))
    )


def budget_utilization(
    spark: SparkSession, source: Source, year: int = 2024
) -> DataFrame:
    """Compare each employee's approved spend and open claims for a year with their budget."""
    tables = open_tables(spark, source)
    created = col("creation_date")
    reports = to_claims(tables["expense_reports"]).where(
        (created >= timestamp_literal(datetime(year, 1, 1)))
        & (created < timestamp_literal(datetime(year + 1, 1, 1)))
    )
    approved = get_approved_claims(reports).select("employee_id", "reimbursement")
    open_claims = lookup(
        reports.where("approve_by IS NULL"),
        with_amount_usd(tables["expenses"]),
        "expense_id",
    ).select("employee_id", "amount_usd")
    employee_totals = (
        union_all([approved, open_claims])
        .groupBy("employee_id")
        .agg(
            total("reimbursement").alias("spent"),
            total("amount_usd", USD_TOTAL_TYPE).alias("open_usd"),
        )
    )
    status_conditions = {
        "over": "spent > budget",
        "at_risk": "spent + open_usd > budget",
    }
    return (
        get_budgets(tables)
        .join(employee_totals, "employee_id", "left")
        .withColumns({name: zeroifnull(name) for name in ("spent", "open_usd")})
        .withColumn("remaining", expr("budget - spent").cast(TOTAL_TYPE))
        .withColumn(
            "status", first_matching_label(status_conditions, otherwise="within")
        )
    )


def top_spenders(spark: SparkSession, source: Source, places: int = 5) -> DataFrame:
    """Rank the employees with the highest approved reimbursements in each cost center.

    Spark applies the top-N limit within each task before the ranking shuffle, so a large cost
    center is never shuffled in full to a single partition.
    """
    tables = open_tables(spark, source)
    employee_totals = (
        get_approved_claims(tables["expense_reports"])
        .where("reimbursement IS NOT NULL")
        .groupBy("employee_id")
        .agg(total("reimbursement").alias("spent"))
        .join(get_cost_centers(tables), "employee_id")
    )
    center_totals = employee_totals.groupBy("cost_center").agg(
        F.sum("spent").alias("center_spent")
    )
    rank_window = Window.partitionBy("cost_center").orderBy(
        desc("spent"), "employee_id"
    )
    return (
        employee_totals.withColumn("position", row_number().over(rank_window))
        .where(col("position") <= places)
        .join(center_totals, "cost_center")
        .selectExpr(
            "cost_center",
            "position",
            "employee_id",
            "spent",
            "try_divide(double(spent), double(center_spent)) AS share",
        )
    )


def currency_exposure(spark: SparkSession, source: Source) -> DataFrame:
    """Total expenses by month and currency, flagging whether they convert at a listed rate or 1:1."""
    return (
        with_normalised_category_and_currency(open_tables(spark, source)["expenses"])
        .groupBy(truncate_to_month("transaction_date").alias("month"), "currency")
        .agg(count("*").alias("expenses"), total("expense_amount").alias("amount"))
        .withColumn(
            "amount_usd", convert_to_usd("amount", "currency").cast(USD_TOTAL_TYPE)
        )
        .withColumn("has_rate", has_rate("currency"))
    )


def unclaimed_expenses(spark: SparkSession, source: Source) -> DataFrame:
    """List non-deleted expenses that have no report, with their USD amount, for accruals."""
    tables = open_tables(spark, source)
    claimed_ids = tables["expense_reports"].select("expense_id").distinct()
    return (
        with_amount_usd(tables["expenses"])
        .where("is_deleted_flag IS NOT TRUE")
        .join(claimed_ids, "expense_id", "left_anti")
        .select("expense_id", "expense_category", "transaction_date", "amount_usd")
    )
