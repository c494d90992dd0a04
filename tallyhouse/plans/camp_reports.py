"""Load the camp model and run camp jobs against the loaded tables."""

from collections.abc import Sequence
from datetime import datetime
from inspect import signature

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.camp.views import student_timetables
from tallyhouse.catalog import discover_batch_jobs
from tallyhouse.model import CAMP_MODEL
from tallyhouse.plans.load import load_if_missing, open_model
from tallyhouse.sources import Source, open_store
from tallyhouse.sources.folders import scratch_scope

DAILY_JOBS = (
    "class_rosters",
    "emergency_contacts",
    "medical_release_coverage",
    "outstanding_payments",
)


def publish_camp_jobs(spark: SparkSession, target: str, names: Sequence[str]) -> None:
    """Run the named camp jobs on the model at ``target`` and publish their results there.

    Jobs that accept a ``target`` write their own tables; other results are saved by job name.
    """
    camp_jobs = discover_batch_jobs(["camp"])
    if unknown := [name for name in names if name not in camp_jobs]:
        raise ValueError(
            f"No camp job named {unknown[0]}; choose from {', '.join(camp_jobs)}"
        )
    store = open_model(spark, target, CAMP_MODEL)
    writer_jobs = [
        name for name in names if "target" in signature(camp_jobs[name]).parameters
    ]
    with store.change() as draft:
        for name in (name for name in names if name not in writer_jobs):
            draft.replace(name, camp_jobs[name](spark, store))
    for name in writer_jobs:
        camp_jobs[name](spark, store, target=target)


@scratch_scope()
def deploy_camp_and_report(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    load_time: datetime | None = None,
    jobs: Sequence[str] = DAILY_JOBS,
) -> DataFrame:
    """Load the camp model if missing, publish the jobs' results, and return student timetables.

    The jobs and ``student_timetables`` read only the loaded tables, never the source tables.
    """
    root = load_if_missing(
        open_store(spark, source, target), CAMP_MODEL, load_time
    ).root
    publish_camp_jobs(spark, root, jobs)
    store = open_model(spark, root, CAMP_MODEL)
    with store.change() as draft:
        draft.replace("student_timetables", student_timetables(store))
    return store["student_timetables"]
