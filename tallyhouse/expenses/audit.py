"""Audit jobs: duplicate claims, incorrect reimbursements, inconsistent states and outliers."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    expr,
    lit,
    make_dt_interval,
    min_by,
    struct,
)

from tallyhouse.expenses.claims import (
    get_approved_claims,
    with_normalised_category_and_currency,
    to_claims,
    with_amount_usd,
)
from tallyhouse.functions.clock import truncate_to_day, seconds_between
from tallyhouse.functions.labels import first_matching_label, explode_labels
from tallyhouse.functions.money import USD_TOTAL_TYPE, TOTAL_TYPE, total, sum_or_zero
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.ordering import lag_non_null, scan_groups
from tallyhouse.operators.quantiles import exact_quantiles
from tallyhouse.sources import Source, Tables, open_tables
from tallyhouse.sources.folders import materialize

CONFLICTS = {
    "approver_without_date": "approve_by IS NOT NULL AND approve_date IS NULL",
    "date_without_approver": "approve_by IS NULL AND approve_date IS NOT NULL",
    "paid_unapproved": "paid_date IS NOT NULL AND approve_date IS NULL",
    "paid_deleted_expense": "paid_date IS NOT NULL AND is_deleted_flag",
    "paid_inactive_employee": "paid_date IS NOT NULL AND NOT is_active_flag",
    "receipt_mismatch": "is_receipt_attach != receipt_attach",
}
VARIANCES = {
    "missing": "reimbursement IS NULL",
    "unconverted": "reimbursement = expense_amount",
    "over": "reimbursement > expected",
    "under": "reimbursement < expected",
}


def _get_expenses_with_claimant(tables: Tables) -> DataFrame:
    """Return non-deleted expenses with the claimant from their first report with an employee id."""
    claimants = (
        tables["expense_reports"]
        .where("employee_id IS NOT NULL")
        .groupBy("expense_id")
        .agg(min_by("employee_id", "report_id").alias("employee_id"))
    )
    active_expenses = tables["expenses"].where("is_deleted_flag IS NOT TRUE")
    return with_normalised_category_and_currency(active_expenses).join(
        claimants, "expense_id"
    )


def multiple_claims(spark: SparkSession, source: Source) -> DataFrame:
    """Find expenses claimed on multiple reports and compute any overpayment."""
    tables = open_tables(spark, source)
    reports = to_claims(tables["expense_reports"])
    # Most expenses have one report, so filter them out with a cheap count before aggregating fully.
    duplicate_keys = reports.groupBy("expense_id").count().where("count > 1")
    overpaid = expr("IF(paid > 0, greatest(paid - amount_usd, 0), 0)").cast(
        USD_TOTAL_TYPE
    )
    return (
        lookup(reports, duplicate_keys, "expense_id", "left_semi")
        .groupBy("expense_id")
        .agg(
            count("*").alias("reports"),
            count_distinct("employee_id").alias("claimants"),
            expr("min(struct(creation_date, report_id)).report_id AS first_report_id"),
            sum_or_zero(expr("IF(paid_date IS NULL, NULL, reimbursement)")).alias(
                "paid"
            ),
        )
        .join(
            with_amount_usd(tables["expenses"]).select("expense_id", "amount_usd"),
            "expense_id",
        )
        .withColumn("overpaid", overpaid)
        .drop("amount_usd")
    )


def double_entered_expenses(
    spark: SparkSession, source: Source, hours: int = 72
) -> DataFrame:
    """Find likely duplicate expenses entered by the same claimant under different ids.

    An expense is flagged if the claimant's previous non-deleted expense with the same amount,
    category and currency is at most ``hours`` older.
    """
    match_keys = ["employee_id", "expense_amount", "category", "currency"]
    sort_keys = ["transaction_date", "expense_id"]
    purchases = _get_expenses_with_claimant(open_tables(spark, source)).select(
        *match_keys, *sort_keys
    )
    gap = col("transaction_date") - col("earlier.transaction_date")
    return (
        scan_groups(
            purchases, match_keys, sort_keys, earlier=lag_non_null(struct(*sort_keys))
        )
        .where(gap <= make_dt_interval(hours=lit(hours)))
        .select(
            "expense_id",
            "employee_id",
            col("earlier.expense_id").alias("previous_expense_id"),
            seconds_between("earlier.transaction_date", "transaction_date").alias(
                "gap_seconds"
            ),
        )
    )


def split_purchases(spark: SparkSession, source: Source, limit: int = 500) -> DataFrame:
    """Find purchases that may have been split to stay under an approval ``limit`` in USD.

    Returns (claimant, day, category) groups whose within-limit expenses together exceed the limit.
    """
    return (
        with_amount_usd(_get_expenses_with_claimant(open_tables(spark, source)))
        .where((col("amount_usd") > 0) & (col("amount_usd") <= limit))
        .groupBy(
            "employee_id", truncate_to_day("transaction_date").alias("day"), "category"
        )
        .agg(
            count("*").alias("expenses"),
            total("amount_usd", USD_TOTAL_TYPE).alias("amount_usd"),
            F.min("expense_id").alias("first_expense_id"),
        )
        .where(col("amount_usd") > limit)
    )


def reimbursement_variance(spark: SparkSession, source: Source) -> DataFrame:
    """Find approved claims whose reimbursement differs from the USD amount rounded to cents."""
    tables = open_tables(spark, source)
    expenses = with_amount_usd(tables["expenses"]).select(
        "expense_id",
        "expense_amount",
        F.round("amount_usd", 2).cast(TOTAL_TYPE).alias("expected"),
    )
    return (
        lookup(get_approved_claims(tables["expense_reports"]), expenses, "expense_id")
        .where("reimbursement IS DISTINCT FROM expected")
        .select(
            "report_id",
            "expected",
            col("reimbursement").alias("reimbursed"),
            expr("reimbursement - expected").cast(TOTAL_TYPE).alias("difference"),
            first_matching_label(VARIANCES).alias("kind"),
        )
    )


def approval_state_conflicts(spark: SparkSession, source: Source) -> DataFrame:
    """Find reports whose approval, payment and receipt fields contradict each other."""
    tables = open_tables(spark, source)
    reports = lookup(
        tables["expense_reports"], tables["expenses"], "expense_id", "left"
    )
    inactive_employees = tables["employees"].where("NOT is_active_flag")
    reports = lookup(reports, inactive_employees, "employee_id", "left")
    return explode_labels(reports, "conflict", CONFLICTS).select(
        "report_id", "conflict"
    )


def amount_outliers(
    spark: SparkSession,
    source: Source,
    min_group_size: int = 20,
    iqr_multiplier: int = 3,
) -> DataFrame:
    """Flag expenses whose amount is a high outlier for their category and currency.

    Outliers exceed ``Q3 + iqr_multiplier * IQR``, computed from exact quartiles.
    """
    expenses = with_normalised_category_and_currency(
        open_tables(spark, source)["expenses"]
    )
    group_keys = ["category", "currency"]
    quartiles = exact_quantiles(
        expenses, group_keys, "expense_amount", q1=Fraction(1, 4), q3=Fraction(3, 4)
    ).where(col("size") >= min_group_size)
    return (
        lookup(expenses, materialize(quartiles), group_keys)
        .where(col("expense_amount") > col("q3") + expr("q3 - q1") * iqr_multiplier)
        .select("expense_id", "expense_amount", "q1", "q3")
    )
