"""Alerts for employees whose approved reimbursements in a year exceed their budget."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, struct, year
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.changes.ledger import prune_to_range, get_existing_rows
from tallyhouse.expenses.claims import get_approved_claims, get_budgets
from tallyhouse.functions.money import TOTAL_TYPE, total
from tallyhouse.operators.joins import lookup, union_all
from tallyhouse.operators.ordering import running_sum, scan_groups
from tallyhouse.sources import Draft, Store, Tables
from tallyhouse.sources.folders import materialize
from tallyhouse.sources.store import upsert_rows
from tallyhouse.streaming.increments import follow
from tallyhouse.streaming.state import StatePartitioner

ALERTS_TABLE = "budget_alerts"
# All counted reports, retained because a late report can change or retract an alert.
CHARGES_TABLE = "budget_charges"
# Sum of positive charges per account: an upper bound on its running total.
CEILINGS_TABLE = "budget_ceilings"

EMPLOYEES_PER_SLICE = 1 << 16

_ACCOUNT_KEY = ["employee_id", "year"]


def raise_budget_alerts(
    streams: Tables, store: Store, interval: str | None = None
) -> StreamingQuery:
    """Maintain ``budget_alerts``: the first report to exceed the budget per employee and year.

    Reports are summed in creation order, not arrival order. An account is recomputed only if it
    has a new report, its upper bound exceeds its budget, and it has no alert before that report.
    All tables are partitioned by employee id range; a micro-batch reads only affected partitions.
    """
    state = StatePartitioner(store, "employee_id", EMPLOYEES_PER_SLICE)

    def process_batch(batch: DataFrame, draft: Draft) -> None:
        partitions = state.touched_by(batch)
        state_tables = state.read(partitions, CEILINGS_TABLE)
        state.write(draft, CHARGES_TABLE, batch)
        budgets = get_budgets(prune_to_range(store, "employees", batch, "employee_id"))
        charged_accounts = materialize(
            _get_charged_accounts(batch, state_tables, budgets)
        )
        ceilings = charged_accounts.select(*_ACCOUNT_KEY, "ceiling")
        if CEILINGS_TABLE in state_tables:
            ceilings = upsert_rows(state_tables[CEILINGS_TABLE], ceilings, _ACCOUNT_KEY)
        state.write(draft, CEILINGS_TABLE, ceilings, replacing=partitions)

        at_risk = charged_accounts.where("ceiling > budget")
        partitions = state.touched_by(at_risk)
        alerts = _recompute_alerts(
            at_risk, batch, state.read(partitions, CHARGES_TABLE, ALERTS_TABLE)
        )
        state.write(draft, ALERTS_TABLE, alerts, replacing=partitions)

    charges = (
        get_approved_claims(streams["expense_reports"])
        .where("reimbursement IS NOT NULL AND employee_id IS NOT NULL")
        .withColumn("year", year("creation_date"))
        .select(*_ACCOUNT_KEY, "creation_date", "report_id", "reimbursement")
    )
    return follow(charges, store, "raise_budget_alerts", process_batch, interval)


def _get_charged_accounts(
    charges: DataFrame, tables: Tables, budgets: DataFrame
) -> DataFrame:
    """Return each charged account's ``earliest`` new charge time, ``ceiling`` and ``budget``."""
    entries = charges.withColumn("ceiling", expr("greatest(reimbursement, 0)"))
    if CEILINGS_TABLE in tables:
        accounts = charges.select(_ACCOUNT_KEY).distinct()
        entries = union_all(
            [entries, get_existing_rows(tables, CEILINGS_TABLE, accounts, _ACCOUNT_KEY)]
        )
    return (
        entries.groupBy(_ACCOUNT_KEY)
        .agg(
            F.min("creation_date").alias("earliest"), total("ceiling").alias("ceiling")
        )
        .join(budgets, "employee_id")
    )


def _recompute_alerts(
    accounts: DataFrame, charges: DataFrame, tables: Tables
) -> DataFrame:
    unchanged_alerts = []
    if ALERTS_TABLE in tables:
        alerts = tables[ALERTS_TABLE]
        can_change = "crossed_at IS NULL OR crossed_at >= earliest"
        accounts = accounts.join(alerts, _ACCOUNT_KEY, "left").where(can_change)
        unchanged_alerts.append(alerts.join(accounts, _ACCOUNT_KEY, "left_anti"))
    if CHARGES_TABLE in tables:
        charges = charges.unionByName(tables[CHARGES_TABLE])
    charges = lookup(charges, accounts.select(*_ACCOUNT_KEY, "budget"), _ACCOUNT_KEY)
    return union_all([_find_first_overruns(charges), *unchanged_alerts])


def _find_first_overruns(charges: DataFrame) -> DataFrame:
    order_by = ["creation_date", "report_id"]
    return (
        scan_groups(charges, _ACCOUNT_KEY, order_by, spent=running_sum("reimbursement"))
        .where("spent > budget")
        .groupBy(_ACCOUNT_KEY)
        .agg(F.min(struct(*order_by, "spent")).alias("first"))
        .selectExpr(
            *_ACCOUNT_KEY,
            "first.report_id",
            "first.creation_date AS crossed_at",
            f"CAST(first.spent AS {TOTAL_TYPE}) AS spent",
        )
    )
