"""Close the expense books: run the update, merge, payment and report steps on one stored model."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tallyhouse.changes.checked import validated_transaction
from tallyhouse.changes.employees import update_employees
from tallyhouse.changes.expenses import merge_corrections
from tallyhouse.changes.payments import PAID_REPORTS_TABLE, pay_due_claims
from tallyhouse.expenses.claims import to_claims, get_cost_centers, with_amount_usd
from tallyhouse.functions.clock import timestamp_literal
from tallyhouse.functions.money import USD_TOTAL_TYPE, total, sum_or_zero
from tallyhouse.model import EXPENSE_MODEL
from tallyhouse.operators.joins import lookup
from tallyhouse.plans.typed_load import store_typed_tables
from tallyhouse.sources import Source, Tables, open_store
from tallyhouse.sources.folders import scratch_scope

# Default run time: the end of the quarter covered by the feed.
QUARTER_END = datetime(2025, 4, 1)


def close_expense_books(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    run_time: datetime = QUARTER_END,
) -> DataFrame:
    """Update employees, merge corrections, pay due claims, and total the payout by cost center.

    Runs on the target's expense model, regardless of how it was loaded. If missing, the model is
    first created from the source's typed tables. Each stage is validated against the model's
    constraints and guards, then committed together with its rejected rows and a checkpoint.
    Rerunning with the same ``run_time`` resumes an interrupted run without duplicating payments.
    """
    store = open_store(spark, source, target)
    mark = f"closing.{run_time.isoformat()}"
    if EXPENSE_MODEL not in store.models:
        store_typed_tables(store)
    stages = {
        "update": update_employees,
        "merge": merge_corrections,
        "pay": partial(pay_due_claims, run_time=run_time),
    }
    for name, stage in stages.items():
        if name not in (finished_stages := store.marks.get(mark, [])):
            with scratch_scope(), validated_transaction(store) as draft:
                stage(draft)
                draft.marks[mark] = [*finished_stages, name]
    return _payout_by_cost_center(store, run_time)


def _payout_by_cost_center(tables: Tables, run_time: datetime) -> DataFrame:
    """Aggregate a payment run's reimbursements and their expenses' USD value by cost center."""
    run_payments_df = tables[PAID_REPORTS_TABLE].where(
        col("paid_at") == timestamp_literal(run_time)
    )
    paid_claims_df = to_claims(tables["expense_reports"]).join(
        run_payments_df, "report_id", "left_semi"
    )
    return (
        lookup(
            paid_claims_df, with_amount_usd(tables["expenses"]), "expense_id", "left"
        )
        .groupBy("employee_id")
        .agg(
            count("*").alias("reports"),
            F.sum("reimbursement").alias("paid"),
            F.sum("amount_usd").alias("claimed_usd"),
        )
        .join(get_cost_centers(tables), "employee_id")
        .groupBy("cost_center")
        .agg(
            count("*").alias("payees"),
            F.sum("reports").alias("reports"),
            total("paid").alias("paid"),
            sum_or_zero("claimed_usd", USD_TOTAL_TYPE).alias("claimed_usd"),
        )
    )
