import time
from fractions import Fraction
from math import ceil

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import last, lead, lit, row_number, spark_partition_id

from tallyhouse.operators import ordering
from tallyhouse.operators.quantiles import exact_quantiles
from tallyhouse.sources.tables import literal_table
from tests.support import assert_rows, physical_plan, session_settings

pytestmark = pytest.mark.usefixtures("spread_out")


@pytest.fixture
def skewed(spark):
    """Return data with a null key and a hot key on a third of rows each, plus many small groups."""
    return spark.range(3000).selectExpr(
        "CASE id % 3 WHEN 0 THEN NULL WHEN 1 THEN 'hot' ELSE string(id % 200) END AS team",
        "IF(id < 2, NULL, hash(id) % 50) AS day",
        "id",
        "hash(id, 1) % 100 AS amount",
        "IF(id % 701 < 3, id, NULL) AS rare",
    )


def test_scan_groups_matches_native_window_functions(skewed):
    scanned_df = ordering.scan_groups(
        skewed,
        ["team"],
        ["day", "id"],
        place=ordering.position(),
        so_far=ordering.running_sum("amount"),
        overall=ordering.group_sum("amount"),
        last_rare=ordering.lag_non_null("rare"),
        next_id=ordering.lead_value("id"),
    )
    window = Window.partitionBy("team").orderBy("day", "id")
    expected_df = skewed.select(
        "*",
        row_number().over(window),
        F.sum("amount").over(window),
        F.sum("amount").over(Window.partitionBy("team")),
        last("rare", True).over(window.rowsBetween(Window.unboundedPreceding, -1)),
        lead("id").over(window),
    )
    assert_rows(scanned_df, expected_df)


def test_single_group_is_scanned_across_multiple_partitions(skewed):
    one_team_df = skewed.withColumn("team", lit("all"))
    scanned_df = ordering.scan_groups(
        one_team_df, ["team"], ["day", "id"], place=ordering.position()
    )
    partition_ids = {
        pid for pid, _ in scanned_df.select(spark_partition_id(), "place").collect()
    }
    assert len(partition_ids) >= 4


def test_results_are_deterministic_after_shuffle_output_loss(spark, skewed):
    numbered_df = ordering.number_rows(skewed, "number", ["day", "id"])
    scanned_df = ordering.scan_groups(
        numbered_df, ["team"], ["number"], place=ordering.position()
    )
    expected = scanned_df.collect()
    spark_env = spark._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert_rows(scanned_df, expected)


def test_planning_is_fast_with_thousands_of_range_boundaries(spark):
    df = spark.range(200_000).withColumn("team", lit("all"))
    many_partitions_conf = {
        "spark.sql.shuffle.partitions": "4000",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
    }
    with session_settings(spark, many_partitions_conf):
        scanned_df = ordering.scan_groups(
            df, ["team"], ["id"], place=ordering.position()
        )
        start_time = time.monotonic()
        assert "Window" in physical_plan(scanned_df)
    assert time.monotonic() - start_time < 40


@settings(max_examples=6)
@given(st.sets(st.integers(-(2**63), 2**63 - 1), max_size=60), st.integers(1, 5))
def test_ids_are_dense_regardless_of_input_partitioning(spark, keys, num_partitions):
    df = literal_table(spark, [(key,) for key in keys], "key bigint").repartition(
        num_partitions
    )
    numbered_df = ordering.number_rows(df, "id", ["key"], start=2**40, step=2)
    assert_rows(
        numbered_df, [(2**40 + 2 * n, key) for n, key in enumerate(sorted(keys))]
    )


def test_quantiles_are_exact(skewed):
    quantiles = {"low": Fraction(1, 4), "high": Fraction(9, 10), "top": Fraction(1)}
    amounts_by_team = {}
    for row in skewed.orderBy("amount").collect():
        amounts_by_team.setdefault(row.team, []).append(row.amount)
    expected = [
        (
            team,
            len(amounts),
            *[amounts[ceil(q * len(amounts)) - 1] for q in quantiles.values()],
        )
        for team, amounts in amounts_by_team.items()
    ]
    assert_rows(exact_quantiles(skewed, ["team"], "amount", **quantiles), expected)
