"""Tests that every job with a reference SQL query returns the same rows as that query."""

import re
from contextlib import nullcontext

import pytest

from tallyhouse.catalog import discover_batch_jobs
from tallyhouse.plain_sql import has_plain_sql, plain_sql
from tallyhouse.session import JobPool
from tests.support import as_if_large, assert_matches_sql, physical_plan


def compare(spark, job, folder):
    result_df = job(spark, folder)
    rows = assert_matches_sql(result_df, plain_sql(job), folder)
    assert not re.search(
        "Python|Pandas|CartesianProduct|NestedLoopJoin", physical_plan(result_df)
    )
    return rows


@pytest.fixture(scope="module", params=["sample", "odd", "empty"])
def comparisons(request, spark):
    """Compare the selected jobs with their SQL on one dataset, running concurrently to save time."""
    folder = request.getfixturevalue(f"{request.param}_folder")
    items = [item for item in request.session.items if item.module is request.module]
    jobs = {item.callspec.params["job"] for item in items}
    with as_if_large(spark) if request.param == "odd" else nullcontext(), JobPool(
        spark
    ) as pool:
        return {job: pool.submit(compare, spark, job, folder) for job in jobs}


@pytest.mark.parametrize(
    "job", [job for job in discover_batch_jobs().values() if has_plain_sql(job)]
)
def test_job_matches_reference_sql(comparisons, job, request):
    rows = comparisons[job].result()
    assert rows or request.node.callspec.params["comparisons"] != "sample"
