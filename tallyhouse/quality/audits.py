"""Audits of stored rows against declared constraints and rules that are not yet enforced."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, expr

from tallyhouse.functions.labels import first_matching_label
from tallyhouse.model import EXPENSE_MODEL, model_named
from tallyhouse.operators.constraints import (
    Check,
    ForeignKey,
    ParentTable,
    Rule,
    Unique,
    detect_violations,
    audit,
    find_check_violations,
    count_check_results,
    declared_checks,
    declared_foreign_keys,
    declared_keys,
    max_width_check,
    required,
    within,
)
from tallyhouse.operators.joins import union_all
from tallyhouse.sources import Source, open_store, open_tables
from tallyhouse.sources.loaded import with_model_names

PROPOSED_RULES = (
    ForeignKey(
        "employees",
        "manager_exists",
        "manager_id",
        ParentTable("employees", "employee_id"),
    ),
    Unique("employees", "email_unique", ("email_address",)),
    Check("employees", "budget_not_negative", broken_if="employee_given_budget < 0"),
    within("expenses", "attendees_count", 0, 255, name="attendees_tinyint"),
    max_width_check("expenses", "expense_currency", 10, name="currency_width_10"),
    required("expense_reports", "employee_id", name="employee_required"),
    max_width_check("expense_reports", "report_purpose", 25, name="purpose_width_25"),
    Unique("expense_reports", "expense_unique", ("expense_id",)),
)

WARNING_SIGNS = (
    Check("employees", "negative_budget", broken_if="employee_given_budget < 0"),
    Check("employees", "own_manager", broken_if="manager_id = employee_id"),
    Check("expenses", "negative_attendees", broken_if="attendees_count < 0"),
    Check(
        "expense_reports",
        "paid_to_nobody",
        "paid_date IS NOT NULL AND employee_id IS NULL",
    ),
)

REQUIRED_FOR_PAYMENT = ("employee_id", "approve_date", "employee_amount_reimbursement")

# The expected (earlier, later) column pair per table and rule. Equal values are allowed.
_AUDIT_DATES = {"updated_before_created": ("created_date", "updated_date")}
DATE_ORDER_RULES = {
    "expense_reports": {
        "approved_before_created": ("creation_date", "approve_date"),
        "paid_before_approved": ("approve_date", "paid_date"),
    },
    "camp_users": {**_AUDIT_DATES, "ends_before_start": ("start_date", "end_date")},
    "camp_schedule": {**_AUDIT_DATES, "ends_before_start": ("start_time", "end_time")},
    "student_payments": _AUDIT_DATES,
    "student_consents": {
        **_AUDIT_DATES,
        "ends_before_start": ("start_date", "end_date"),
    },
}

BATCH_STATUSES = {
    "undeclared": "expected IS NULL",
    "ok": "actual = expected",
    "short": "actual < expected",
    "over": "actual > expected",
}


def audit_declared_constraints(spark: SparkSession, source: Source) -> DataFrame:
    """Check the typed expense tables against every constraint declared in their model."""
    tables = open_tables(spark, source)
    rules: list[Rule] = []
    for table in EXPENSE_MODEL.tables:
        rules += declared_checks(table) + declared_keys(table)
        rules += declared_foreign_keys(EXPENSE_MODEL, table)
    return audit(with_model_names(tables, EXPENSE_MODEL), rules)


def incomplete_reports(
    spark: SparkSession, source: Source, columns: Sequence[str] = REQUIRED_FOR_PAYMENT
) -> DataFrame:
    """List each report's missing values in columns that are nullable but required for payment."""
    checks = [required("expense_reports", column, name=column) for column in columns]
    reports = open_tables(spark, source)["expense_reports"]
    return find_check_violations(reports, checks).selectExpr(
        "report_id", "rule AS column_name"
    )


def warning_signs(
    spark: SparkSession, source: Source, rules: Sequence[Rule] = WARNING_SIGNS
) -> DataFrame:
    """Report whether each sanity check has violations. All should pass before closing the books.

    All checks run in one lazy plan, in which every task stops at its first violating row.
    """
    return detect_violations(open_tables(spark, source), rules).withColumnRenamed(
        "rule", "sign"
    )


def broken_keys(
    spark: SparkSession, source: Source, model: str = "expense"
) -> DataFrame:
    """Report whether each declared key and foreign key of a model has any violations."""
    model_spec, rules = model_named(model), []
    for table in model_spec.tables:
        rules += declared_keys(table) + declared_foreign_keys(model_spec, table)
    results = detect_violations(
        with_model_names(open_tables(spark, source), model_spec), rules
    )
    return results.withColumnRenamed("is_present", "is_broken")


def audit_new_constraints(
    spark: SparkSession, source: Source, rules: Sequence[Rule] = PROPOSED_RULES
) -> DataFrame:
    """Check the stored rows against proposed constraints and report which could be added."""
    violations = audit(open_tables(spark, source), rules)
    return violations.withColumn("can_add", expr("violations = 0"))


def check_date_order(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Count rows with out-of-order dates or times, among those where both values are non-null.

    The violating rows are published as ``<table>_out_of_order``, with their ``rule``.
    """
    store = open_store(spark, source, target)
    summaries = []
    with store.change() as draft:
        for table, rules in DATE_ORDER_RULES.items():
            checks = [
                Check(table, rule, f"{later} < {earlier}")
                for rule, (earlier, later) in rules.items()
            ]
            draft.replace(
                f"{table}_out_of_order", find_check_violations(store[table], checks)
            )
            summaries.append(count_check_results(store[table], checks))
    return union_all(summaries)


def reconcile_batch_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each feed batch's distinct record count with the count declared by its sender."""
    return (
        open_tables(spark, source)["expense_feed"]
        .groupBy("batch_id")
        .agg(
            F.max("batch_rows").cast("bigint").alias("expected"),
            count("*").alias("delivered"),
            count_distinct("feed_id").alias("actual"),
        )
        .withColumn("status", first_matching_label(BATCH_STATUSES))
    )
