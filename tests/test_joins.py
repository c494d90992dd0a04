from itertools import combinations, product
from random import Random

import pytest
from pyspark.sql.functions import col, spark_partition_id

from tallyhouse.operators.intervals import find_overlapping_pairs
from tallyhouse.operators.joins import HotKeys, salted_join, lookup
from tallyhouse.operators.similarity import one_edit_apart
from tallyhouse.sources.tables import literal_table
from tests.support import (
    LOW_SKEW_THRESHOLD_CONF,
    assert_rows,
    executed_plan,
    plan_metrics,
    session_settings,
    values,
)

pytestmark = pytest.mark.usefixtures("spread_out")


@pytest.fixture
def facts(spark):
    return spark.range(30_000, numPartitions=8).selectExpr(
        "CASE id % 3 WHEN 0 THEN 7 ELSE nullif(id % 5000, 11) END AS key",
        "hash(id) AS payload",
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_uses_skew_join_between_aggregations(spark, facts, how):
    lookup_df = spark.range(8000).groupBy((col("id") % 4000).alias("key")).count()
    with session_settings(spark, LOW_SKEW_THRESHOLD_CONF):
        totals = lookup(facts, lookup_df, "key", how).groupBy("key").sum()
        assert "skew=true" in executed_plan(totals)
    assert_rows(lookup(facts, lookup_df, "key", how), facts.join(lookup_df, "key", how))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_hot_key_is_salted_with_aqe_disabled(spark, facts, how):
    lookup_df = spark.range(0 if how != "left_anti" else 8, 4000).selectExpr(
        "int(id) AS key", "id"
    )
    settings = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": "32",
    }
    with session_settings(spark, settings):
        joined = HotKeys(facts, "key", "payload").lookup(lookup_df, how)
        partition_sizes = values(joined.groupBy(spark_partition_id()).count(), "count")
        assert partition_sizes[-1] < 0.15 * sum(partition_sizes)
        assert_rows(joined, facts.join(lookup_df, "key", how))


def test_lookup_supports_null_safe_join(spark):
    df = literal_table(spark, [(None,), (1,)], "key int")
    lookup_df = literal_table(spark, [(None, "none")], "key int, name string")
    assert_rows(lookup(df, lookup_df, "key", nulls_match=True), [(None, "none")])
    assert_rows(lookup(df, lookup_df, "key"), [])


def test_salted_join_distributes_hot_key_across_partitions(spark):
    left = spark.range(90).selectExpr("IF(id < 60, 0, id) AS key", "id AS a")
    right = left.withColumnRenamed("a", "b")
    joined = salted_join(left, right, ["key"], "b", rows_per_lane=4)
    assert_rows(joined, left.join(right, "key"))
    key_partitions = joined.select("key", spark_partition_id()).collect()
    assert len({partition_id for key, partition_id in key_partitions if key == 0}) >= 4


@pytest.mark.parametrize(("rows_per_lane", "crowded_keys"), [(4, 1), (1000, 0)])
def test_salted_join_broadcasts_only_hot_keys(spark, rows_per_lane, crowded_keys):
    right = spark.range(90).selectExpr("IF(id < 60, 0, id) AS key", "id AS b")
    left = right.selectExpr("key", "explode(sequence(b, b + 3)) AS a")
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10MB"}):
        joined = salted_join(left, right, ["key"], "b", rows_per_lane)
        broadcast_rows = plan_metrics(joined, "BroadcastExchangeExec", "numOutputRows")
    assert max(broadcast_rows, default=0) <= crowded_keys
    assert_rows(joined, left.join(right, "key"))


@pytest.mark.parametrize("rows_per_lane", [2, 1000])
def test_overlapping_pairs_match_brute_force(spark, rows_per_lane):
    rng = Random(3)
    times = [-5, *range(0, 90_000, 1800), 3599, 3601]
    sessions = [(key % 2, key, *sorted(rng.sample(times, 2))) for key in range(120)]
    expected = [
        (a[0], a[1], b[1], overlap)
        for a, b in combinations(sessions, 2)
        if a[0] == b[0] and (overlap := min(a[3], b[3]) - max(a[2], b[2])) > 0
    ]
    df = literal_table(
        spark, sessions, "room int, id int, start_time int, end_time int"
    )
    assert_rows(find_overlapping_pairs(df, ["room"], "id", rows_per_lane), expected)


def is_one_edit_apart(a: str, b: str) -> bool:
    suffixes = [(a[n:], b[n:]) for n in range(len(a) + 1) if a[:n] == b[:n]]
    return a != b and any(x[1:] in (y, y[1:]) or x == y[1:] for x, y in suffixes)


def test_one_edit_apart_matches_brute_force(spark):
    words = ["".join(word) for size in range(5) for word in product("aé𝒵", repeat=size)]
    left = [*words[::2], "b" * 400 + "c", "b" * 900]
    right = [*words[::3], "b" * 400]
    pairs = one_edit_apart(
        literal_table(spark, zip(left), "typed string"),
        literal_table(spark, zip(right), "known string"),
    )
    assert_rows(
        pairs, [pair for pair in product(left, right) if is_one_edit_apart(*pair)]
    )


def test_one_edit_apart_finds_edits_throughout_long_string(spark):
    text = "".join(Random(1).choices("abcdé", k=40_000))
    positions = [
        0,
        255,
        256,
        257,
        511,
        512,
        13_332,
        13_333,
        26_665,
        26_666,
        39_999,
        40_000,
    ]
    edits = product(positions, ("", "z"), (0, 1))
    edited = {
        text[:n] + inserted + text[n + num_deleted :]
        for n, inserted, num_deleted in edits
    } - {text}
    pairs = one_edit_apart(
        literal_table(spark, zip([*edited, "z" + text + "z"]), "typed string"),
        literal_table(spark, [(text,)], "known string"),
    )
    assert set(values(pairs, "typed")) == edited


def test_one_edit_apart_covers_every_position_and_length(spark):
    known = ["abcdefghijk"[:size] for size in range(12)]
    edits = product(known, range(12), ("", "z"), (0, 1))
    typed = {
        text[:n] + inserted + text[n + num_deleted :]
        for text, n, inserted, num_deleted in edits
    }
    pairs = one_edit_apart(
        literal_table(spark, zip([*typed, None]), "typed string"),
        literal_table(spark, zip([*known, None]), "known string"),
    )
    assert_rows(
        pairs, [pair for pair in product(typed, known) if is_one_edit_apart(*pair)]
    )


@pytest.mark.parametrize(
    "typed, known", [([], ["a"]), (["a"], []), ([None], [None, ""])]
)
def test_one_edit_apart_returns_no_pairs_for_empty_tables_or_nulls(spark, typed, known):
    pairs = one_edit_apart(
        literal_table(spark, zip(typed), "typed string"),
        literal_table(spark, zip(known), "known string"),
    )
    assert pairs.columns == ["typed", "known"] and pairs.isEmpty()


def test_one_edit_apart_prunes_non_candidates_before_shuffling_variants(spark):
    # Synthetic names sharing a first name, plus a synthetic misspelling of one of them.
    known = spark.range(1000).selectExpr(
        "'alexandra ' || left(md5(string(id)), 10) AS known"
    )
    name = known.first().known
    pairs = one_edit_apart(literal_table(spark, [(name[1:],)], "typed string"), known)
    assert (
        sum(plan_metrics(pairs, "ShuffleExchangeExec", "shuffleRecordsWritten")) < 1000
    )
    assert_rows(pairs, [(name[1:], name)])


def test_one_edit_apart_never_broadcasts_substrings(spark):
    typed = literal_table(spark, [("abcd",)], "typed string")
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10m"}):
        plan = executed_plan(
            one_edit_apart(typed, typed.selectExpr("left(typed, 3) AS known"))
        )
    joins = [line for line in plan.splitlines() if "LeftSemi" in line]
    assert joins and all("SortMergeJoin" in join for join in joins)


@pytest.mark.parametrize("tasks", [8, 211])
def test_hot_key_replication_scales_linearly_with_task_count(spark, monkeypatch, tasks):
    monkeypatch.setattr("tallyhouse.operators.joins.shuffle_tasks", lambda _: tasks)
    key_expr = "CASE WHEN id < 1000 THEN NULL WHEN id < 21000 THEN 0 ELSE id % 300 END"
    df = spark.range(60_000).selectExpr("id", f"{key_expr} AS key")
    lookup_df = spark.range(299).selectExpr("id AS key", "-id AS value")
    hot_keys = HotKeys(df, "key", "id")
    salt_counts = dict(hot_keys._copied(lookup_df).groupBy("key").count().collect())
    assert salt_counts[0] == tasks
    assert sum(salt_counts.values()) <= len(salt_counts) + 4 * tasks

    def sum_ids(joined):
        return joined.groupBy("key", "value").sum("id")

    assert_rows(
        sum_ids(hot_keys.lookup(lookup_df, "left")),
        sum_ids(df.join(lookup_df, "key", "left")),
    )
