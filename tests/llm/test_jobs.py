import duckdb
import pytest

from tallyhouse.catalog import discover_batch_jobs
from tallyhouse.cli import main
from tallyhouse.llm import jobs
from tallyhouse.plain_sql import plain_sql
from tests.llm.corpus import documents, prose, table
from tests.support import assert_rows


@pytest.mark.parametrize(
    "job, name",
    [
        (jobs.nearest_vectors, "embeddings"),
        (jobs.repeated_passages, "documents"),
        (jobs.phrase_collocations, "documents"),
        (jobs.source_divergence, "documents"),
    ],
)
def test_job_matches_reference_sql(spark, sample_folder, job, name):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{sample_folder}/{name}.parquet").create_view(name)
        expected = conn.sql(plain_sql(job)).to_arrow_table()
    result = job(spark, sample_folder)
    assert result.columns == expected.column_names and len(expected)
    assert_rows(result, expected)


@pytest.mark.parametrize("job", discover_batch_jobs(["llm"]).values())
def test_job_handles_all_null_columns(spark, job):
    tables = {
        "documents": documents(spark, {1: None, 2: None, 3: None}),
        "labels": table(spark, "labels", [(1, 0, 1), (2, 1, 0), (3, 1, 1)]),
        "pages": table(spark, "pages", [(n, None, None) for n in range(3)]),
        "benchmark": table(spark, "benchmark", [(1, prose(1)), (2, None)]),
        "embeddings": table(spark, "embeddings", [(n, None) for n in range(3)]),
    }
    empty_result_jobs = (
        jobs.nearest_vectors,
        jobs.phrase_collocations,
        jobs.source_divergence,
    )
    expected = {**dict.fromkeys(empty_result_jobs, 0), jobs.training_sequences: 1}.get(
        job, 3
    )
    assert len(job(spark, tables).collect()) == expected


def test_job_runs_from_cli(spark, sample_folder, target):
    options = [
        "--source",
        sample_folder,
        "--k",
        "2",
        "--query-every",
        "100",
        "--output",
        target,
    ]
    main(["nearest_vectors", *options], jobs=discover_batch_jobs(["llm"]))
    assert_rows(
        spark.read.parquet(target), jobs.nearest_vectors(spark, sample_folder, 2, 100)
    )
