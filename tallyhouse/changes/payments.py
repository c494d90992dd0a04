"""Pay out approved claims."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnotnull

from tallyhouse.changes.checked import validated_transaction
from tallyhouse.expenses.claims import to_claims
from tallyhouse.functions.clock import timestamp_literal, resolve_run_time
from tallyhouse.functions.money import total
from tallyhouse.functions.text import full_name
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.mutations import delete, update
from tallyhouse.operators.ordering import number_rows
from tallyhouse.sources import Draft, Source, open_store, open_tables
from tallyhouse.sources.folders import materialize

# The amount paid to each employee and the reports settled in each payment run.
PAYOUTS_TABLE = "payouts"
PAID_REPORTS_TABLE = "paid_reports"


def payment_vouchers(spark: SparkSession, source: Source, start: int = 1) -> DataFrame:
    """Assign consecutive voucher numbers to paid reports, ordered by payment date."""
    paid_claims = to_claims(open_tables(spark, source)["expense_reports"]).where(
        "paid_date IS NOT NULL"
    )
    payments = paid_claims.select(
        "paid_date", "report_id", "employee_id", "reimbursement"
    )
    return number_rows(payments, "voucher", ["paid_date", "report_id"], start)


def reimbursement_payment_run(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    run_time: datetime | None = None,
) -> DataFrame:
    """Pay each employee their approved, unpaid claims, and return this run's payouts.

    Negative claims offset positive ones, and only a positive balance is paid. The ``payouts`` and
    the reports' paid dates are committed atomically, so no payment is duplicated or left marked
    as unpaid. ``run_time`` defaults to the current time.
    """
    with validated_transaction(open_store(spark, source, target)) as draft:
        return pay_due_claims(draft, resolve_run_time(run_time))


def pay_due_claims(draft: Draft, run_time: datetime) -> DataFrame:
    """Write one payment run to the draft of a validated transaction, and return its payouts."""
    reports = draft["expense_reports"]
    run_timestamp = timestamp_literal(run_time)
    is_due = (col("approve_date") <= run_timestamp) & expr(
        "paid_date IS NULL AND employee_amount_reimbursement IS NOT NULL"
    )
    due_reports = materialize(reports.where(is_due))
    balances = due_reports.groupBy("employee_id").agg(
        count("*").alias("reports"),
        total("employee_amount_reimbursement").alias("amount"),
        F.min("approve_date").alias("oldest_approval"),
    )
    payees = draft["employees"].select("employee_id", full_name().alias("payee"))
    payouts = materialize(payees.join(balances.where("amount > 0"), "employee_id"))

    # Join only the due reports; all other rows are copied to the new files unchanged.
    due_with_payouts = lookup(due_reports, payouts, "employee_id", "left")
    is_paid = isnotnull("amount")
    updated_reports = update(
        due_with_payouts, is_paid, {"paid_date": run_timestamp}
    ).select(reports.columns)
    draft.append(PAYOUTS_TABLE, payouts.withColumn("paid_at", run_timestamp))
    draft.append(
        PAID_REPORTS_TABLE,
        due_with_payouts.where(is_paid).select(
            "report_id", run_timestamp.alias("paid_at")
        ),
    )
    draft.replace("expense_reports", delete(reports, is_due).union(updated_reports))
    return payouts
