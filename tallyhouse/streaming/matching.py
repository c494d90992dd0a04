"""Join a stream of reports to a stream of expenses."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, make_dt_interval
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.changes.ledger import get_existing_rows
from tallyhouse.expenses.claims import with_amount_usd
from tallyhouse.operators.joins import HotKeys, union_all
from tallyhouse.sources import Draft, Store, Tables
from tallyhouse.sources.folders import materialize
from tallyhouse.streaming.increments import follow
from tallyhouse.streaming.state import StatePartitioner

MATCHES_TABLE = "claim_matches"
ARRIVED_EXPENSES_TABLE = "arrived_expenses"
WAITING_REPORTS_TABLE = "waiting_reports"

EXPENSES_PER_SLICE = 1 << 22


def match_claims(
    streams: Tables, store: Store, interval: str | None = None, days: int = 90
) -> StreamingQuery:
    """Append to ``claim_matches`` each report created within ``days`` after its expense.

    Either side may arrive first, with any delay. A report is buffered until its expense arrives and
    is then evaluated once, so only expenses are retained indefinitely. Both are partitioned by
    expense id range, and a buffered report is reread only when its partition gets a new expense.
    """
    state = StatePartitioner(store, "expense_id", EXPENSES_PER_SLICE)

    def process_batch(batch: DataFrame, draft: Draft) -> None:
        new_expenses = batch.where("report_id IS NULL").select(expenses.columns)
        new_reports = batch.where("report_id IS NOT NULL").select(reports.columns)
        expense_partitions = state.touched_by(new_expenses)
        state.write(draft, ARRIVED_EXPENSES_TABLE, new_expenses)

        pending_reports = union_all(
            [
                new_reports,
                *state.read(expense_partitions, WAITING_REPORTS_TABLE).values(),
            ]
        )
        state_tables = state.read(state.touched_by(new_reports), ARRIVED_EXPENSES_TABLE)
        claimed_ids = new_reports.select("expense_id").distinct()
        stored_expenses = [
            get_existing_rows(state_tables, name, claimed_ids, ["expense_id"])
            for name in state_tables
        ]
        available_expenses = union_all([new_expenses, *stored_expenses])
        joined = HotKeys(pending_reports, "expense_id", "report_id").lookup(
            available_expenses, "left"
        )
        joined = materialize(
            joined.select(*reports.columns, "transaction_date", "amount_usd")
        )

        transaction_date = col("transaction_date")
        in_window = col("creation_date").between(
            transaction_date, transaction_date + make_dt_interval(lit(days))
        )
        matches = joined.where(in_window).drop("creation_date", "transaction_date")
        draft.append(MATCHES_TABLE, matches)
        unmatched_reports = joined.where(transaction_date.isNull()).select(
            reports.columns
        )
        state.write(
            draft,
            WAITING_REPORTS_TABLE,
            unmatched_reports,
            replacing=expense_partitions,
        )

    reports = (
        streams["expense_reports"]
        .where("expense_id IS NOT NULL")
        .select("report_id", "expense_id", "employee_id", "creation_date")
    )
    expenses = with_amount_usd(streams["expenses"]).select(
        "expense_id", "transaction_date", "amount_usd"
    )
    return follow(
        union_all([reports, expenses]), store, "match_claims", process_batch, interval
    )
