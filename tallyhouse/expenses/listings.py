"""Simple listings and aggregations for day-to-day accounting."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr, lit

from tallyhouse.expenses.claims import get_approved_claims, to_claims
from tallyhouse.expenses.exceptions import MAX_CLAIM_AGE_DAYS
from tallyhouse.expenses.reports import (
    PERIOD_END,
    PERIOD_START,
    get_reports_created_between,
)
from tallyhouse.functions.clock import subtract_days
from tallyhouse.functions.money import total, usd_rate
from tallyhouse.functions.text import normalise_text, full_name
from tallyhouse.sources import Source, open_tables
from tallyhouse.sources.reads import read_equal, read_joined

_CLAIM_COLUMNS = ("report_id", "employee_id", "creation_date", "reimbursement")
_CLAIM_WITH_CLAIMANT_COLUMNS = (
    *_CLAIM_COLUMNS,
    "expense_id",
    "employee",
    "cost_center",
)


def read_table(
    spark: SparkSession, source: Source, name: str = "expenses"
) -> DataFrame:
    """Read a table with its declared schema."""
    return open_tables(spark, source)[name]


def _read_claims(spark: SparkSession, source: Source) -> DataFrame:
    return to_claims(read_table(spark, source, "expense_reports"))


def employee_directory(spark: SparkSession, source: Source) -> DataFrame:
    """List every employee's full name and email address."""
    employees = read_table(spark, source, "employees")
    return employees.select(
        "employee_id", full_name().alias("employee"), "email_address"
    )


def purchase_register(spark: SparkSession, source: Source) -> DataFrame:
    """List every purchase with short, ledger-style column names."""
    return _select_register_columns(read_table(spark, source, "expenses"))


def _select_register_columns(expenses: DataFrame) -> DataFrame:
    return expenses.selectExpr(
        "transaction_date AS bought_at",
        "expense_id",
        "expense_category AS category",
        "expense_amount AS amount",
        "expense_currency AS currency",
    )


def purchases_in_currency(
    spark: SparkSession, source: Source, currency: str | None = "EUR"
) -> DataFrame:
    """List the purchases made in the given currency. A null currency matches no rows."""
    tables = open_tables(spark, source)
    return _select_register_columns(
        read_equal(tables, "expenses", expense_currency=currency)
    )


def applied_exchange_rates(spark: SparkSession, source: Source) -> DataFrame:
    """List every purchase with its USD exchange rate."""
    return purchase_register(spark, source).withColumn("usd_rate", usd_rate("currency"))


def reports_awaiting_approval(spark: SparkSession, source: Source) -> DataFrame:
    """List reports with no approval date, including those without a matching expense."""
    return (
        _read_claims(spark, source)
        .where("approve_date IS NULL")
        .select(*_CLAIM_COLUMNS)
    )


def reports_with_approver(spark: SparkSession, source: Source) -> DataFrame:
    """List reports with a non-null approver (even an empty string), which count as spend."""
    return get_approved_claims(_read_claims(spark, source)).select(
        *_CLAIM_COLUMNS, "approve_by"
    )


def reports_of_period(
    spark: SparkSession,
    source: Source,
    start: datetime = PERIOD_START,
    end: datetime = PERIOD_END,
) -> DataFrame:
    """List reports created between ``start`` and ``end``, inclusive."""
    return to_claims(
        get_reports_created_between(open_tables(spark, source), start, end)
    ).select(*_CLAIM_COLUMNS)


def reports_to_follow_up(spark: SparkSession, source: Source) -> DataFrame:
    """List reports that are approved but unpaid, or marked as missing a required receipt."""
    is_unpaid = expr("approve_date IS NOT NULL AND paid_date IS NULL")
    is_missing_receipt = expr("is_receipt_required AND NOT is_receipt_attach")
    return (
        _read_claims(spark, source)
        .where(is_unpaid | is_missing_receipt)
        .select(*_CLAIM_COLUMNS)
    )


def claim_windows(
    spark: SparkSession, source: Source, days: int = MAX_CLAIM_AGE_DAYS
) -> DataFrame:
    """Return the earliest claimable transaction timestamp for each report."""
    oldest_claimable = subtract_days(col("creation_date"), lit(days)).alias(
        "oldest_claimable"
    )
    return _read_claims(spark, source).select(
        "report_id", "creation_date", oldest_claimable
    )


def _read_claimants(spark: SparkSession, source: Source) -> DataFrame:
    return read_table(spark, source, "employees").withColumn("employee", full_name())


def reports_with_claimants(spark: SparkSession, source: Source) -> DataFrame:
    """List reports that match an employee, with the claimant's name and cost center."""
    tables = open_tables(spark, source)
    claimants = _read_claimants(spark, source)
    reports = read_joined(tables, "expense_reports", claimants, "employee_id")
    return to_claims(reports).select(*_CLAIM_WITH_CLAIMANT_COLUMNS)


def claimed_purchases(spark: SparkSession, source: Source) -> DataFrame:
    """List reports that match both an employee and an expense, with the details of each."""
    tables = open_tables(spark, source)
    purchases = purchase_register(spark, source)
    reports = read_joined(tables, "expense_reports", purchases, "expense_id")
    claims = to_claims(reports).join(_read_claimants(spark, source), "employee_id")
    return claims.select(
        *_CLAIM_WITH_CLAIMANT_COLUMNS, *purchases.drop("expense_id").columns
    )


def reimbursed_per_claimant(spark: SparkSession, source: Source) -> DataFrame:
    """Sum reimbursements by employee id. Reports with a null id form their own group."""
    reimbursed = total("reimbursement").alias("reimbursed")
    return _read_claims(spark, source).groupBy("employee_id").agg(reimbursed)


def approvals_per_purpose(spark: SparkSession, source: Source) -> DataFrame:
    """Count all reports and reports with an approver, per purpose."""
    return (
        _read_claims(spark, source)
        .groupBy(normalise_text("report_purpose").alias("purpose"))
        .agg(count("*").alias("reports"), count("approve_by").alias("approved"))
    )


def frequent_claimants(
    spark: SparkSession, source: Source, min_reports: int = 12
) -> DataFrame:
    """List the employee ids with at least ``min_reports`` reports."""
    return (
        _read_claims(spark, source)
        .groupBy("employee_id")
        .agg(count("employee_id").alias("reports"))
        .where(col("reports") >= min_reports)
    )
