"""Deploy the expense model in resumable stages and run its five reports."""

from datetime import datetime
from inspect import signature
from itertools import chain
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.expenses import reports
from tallyhouse.functions.clock import resolve_run_time
from tallyhouse.model import EXPENSE_MODEL
from tallyhouse.model.spec import group_by_dependency_level
from tallyhouse.plans.load import load_tables, require_model
from tallyhouse.sources import Source, Store, open_store
from tallyhouse.sources.folders import new_scratch_path

REPORTS = {
    "spend_by_cost_center": reports.spend_by_cost_center,
    "expenses_in_usd": reports.expenses_in_usd,
    "rejected_expenses": reports.rejected_expenses,
    "frequent_expense_types": reports.frequent_expense_types,
    "employee_reimbursements": reports.employee_reimbursements,
}

_FINISHED_STAGES_KEY = "deploy.finished_stages"
_LOAD_TIME_KEY = "deploy.load_time"


def deploy_next_stage(
    spark: SparkSession, source: Source, target: str, load_time: datetime | None = None
) -> bool:
    """Load the next group of tables in dependency order and return whether any stages remain.

    Progress is checkpointed in the target, so earlier stages may have run in this process or in
    an interrupted one. The load time is persisted there too, so that every stage uses the same
    timestamp.
    """
    store = open_store(spark, source, target)
    stages = group_by_dependency_level(EXPENSE_MODEL.tables)
    finished_stages = store.marks.get(_FINISHED_STAGES_KEY, [])
    resolved_time = (
        _load_time(store) if finished_stages else resolve_run_time(load_time)
    )
    if load_time not in (None, resolved_time):
        raise ValueError(
            f"{target} is being deployed with the load time {resolved_time}"
        )
    if len(finished_stages) == len(stages):
        return False

    names = [table.name for table in stages[len(finished_stages)]]
    with store.change() as draft:
        load_tables(
            draft,
            EXPENSE_MODEL,
            names,
            resolved_time,
            loaded=[*chain(*finished_stages)],
        )
        draft.marks |= {
            _FINISHED_STAGES_KEY: [*finished_stages, names],
            _LOAD_TIME_KEY: resolved_time.isoformat(),
        }
    return len(finished_stages) + 1 < len(stages)


def _load_time(store: Store) -> datetime:
    return datetime.fromisoformat(store.marks[_LOAD_TIME_KEY])


def run_report(store: Store, name: str, **parameters: Any) -> DataFrame:
    """Run one of the five reports by name on a loaded expense model."""
    return REPORTS[name](store.spark, require_model(store, EXPENSE_MODEL), **parameters)


def deploy_and_report(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    load_time: datetime | None = None,
    report: str = "spend_by_cost_center",
    start: datetime = datetime(2024, 1, 1),
    end: datetime | None = None,
    employee_id: int | None = None,
    min_count: int = 2,
) -> DataFrame:
    """Load the expense model, resuming any interrupted run, and publish one report.

    The report is written to a table of the same name and receives only the parameters it accepts.
    ``end`` defaults to the load time. The model's tables are also registered in the session
    catalog, e.g. as ``expense.report``.
    """
    if report not in REPORTS:
        raise ValueError(f"No report named {report}; choose from {', '.join(REPORTS)}")
    target = target or new_scratch_path(spark, "store")
    has_more_stages = True
    while has_more_stages:
        has_more_stages = deploy_next_stage(spark, source, target, load_time)

    store = Store(spark, target)
    store.attach()
    available_params = {
        "start": start,
        "end": end or _load_time(store),
        "employee_id": employee_id,
        "min_count": min_count,
    }
    accepted_params = signature(REPORTS[report]).parameters
    parameters = {
        name: value
        for name, value in available_params.items()
        if name in accepted_params
    }
    with store.change() as draft:
        draft.replace(report, run_report(store, report, **parameters))
    return store[report]
