"""Policy exceptions, both detected from the data and recorded manually."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from tallyhouse.expenses.claims import get_budgets, with_amount_usd
from tallyhouse.functions.labels import explode_labels
from tallyhouse.functions.money import USD_TOTAL_TYPE, has_rate, sum_or_zero
from tallyhouse.functions.text import normalise_text
from tallyhouse.operators.joins import lookup
from tallyhouse.sources import Source, Tables, open_tables

MAX_CLAIM_AGE_DAYS = 365

POLICY_RULES = {
    "missing_receipt": "is_receipt_required AND NOT receipt_attach",
    "over_budget": "amount_usd > budget",
    "unsupported_currency": "NOT has_rate",
    "stale_transaction": f"creation_date - transaction_date > INTERVAL {MAX_CLAIM_AGE_DAYS} DAYS",
}


def count_recorded_exceptions(tables: Tables) -> DataFrame:
    """Count the exceptions per expense id as ``recorded``, including duplicate rows."""
    return (
        tables["expense_exceptions"]
        .where("expense_id IS NOT NULL")
        .groupBy("expense_id")
        .agg(count("*").alias("recorded"))
    )


def enrich_claims(tables: Tables, how: str = "inner") -> DataFrame:
    """Add the columns ``POLICY_RULES`` needs. A left join keeps reports without an expense."""
    expenses = (
        with_amount_usd(tables["expenses"])
        .withColumn("has_rate", has_rate())
        .join(count_recorded_exceptions(tables), "expense_id", "left")
    )
    reports = lookup(
        tables["expense_reports"], get_budgets(tables), "employee_id", "left"
    )
    return lookup(reports, expenses, "expense_id", how)


def detect_claim_exceptions(spark: SparkSession, source: Source) -> DataFrame:
    """List each claim's policy violations and whether its expense has any recorded exception."""
    violations = explode_labels(
        enrich_claims(open_tables(spark, source)), "rule", POLICY_RULES
    )
    return violations.selectExpr(
        "report_id", "rule", "expense_id", "recorded IS NOT NULL AS on_record"
    )


def reconcile_exception_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Find reports whose manual exception count is null or differs from the recorded count."""
    tables = open_tables(spark, source)
    return (
        lookup(
            tables["expense_reports"],
            count_recorded_exceptions(tables),
            "expense_id",
            "left",
        )
        .selectExpr("report_id", "expense_id", "exception_count AS stated", "recorded")
        .fillna(0, ["recorded"])
        .where("stated IS DISTINCT FROM recorded")
    )


def exception_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Summarise recorded exceptions by code and severity, summing each expense once per group."""
    tables = open_tables(spark, source)
    group_keys = (
        normalise_text("exception_code").alias("code"),
        normalise_text("severity_level").alias("severity"),
    )
    counts_per_expense = (
        tables["expense_exceptions"].groupBy(*group_keys, "expense_id").count()
    )
    return (
        lookup(
            counts_per_expense,
            with_amount_usd(tables["expenses"]),
            "expense_id",
            "left",
        )
        .groupBy("code", "severity")
        .agg(
            F.sum("count").alias("exceptions"),
            expr("sum(IF(amount_usd IS NULL, count, 0)) AS unlinked"),
            count("amount_usd").alias("expenses"),
            sum_or_zero("amount_usd", USD_TOTAL_TYPE).alias("amount_usd"),
        )
    )
