import random
from hashlib import sha256

import pytest

from tallyhouse.llm import substrings
from tallyhouse.llm.batches import map_tasks
from tallyhouse.llm.count_min import filter_candidate_duplicates
from tallyhouse.llm.jobs import repeated_passages
from tallyhouse.llm.substrings import find_duplicate_passages, remove_duplicate_passages
from tallyhouse.sources.folders import materialize
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    edge_case_documents,
    prose,
    split_words,
)
from tests.support import assert_rows, session_settings


def reference_substring_dedup(texts, width):
    seen_windows = set()
    for doc_id in sorted(texts):
        words = split_words(texts[doc_id])
        windows = [
            " ".join(words[n : n + width]) for n in range(len(words) - width + 1)
        ]
        starts = [n for n, window in enumerate(windows) if window in seen_windows]
        removed = {
            position for start in starts for position in range(start, start + width)
        }
        deduped_text = " ".join(
            word for position, word in enumerate(words) if position not in removed
        )
        seen_windows.update(windows)
        yield doc_id, len(words), len(removed), sha256(
            deduped_text.encode()
        ).hexdigest()


@pytest.mark.parametrize("width", [1, 2, 7, 12])
def test_dedup_matches_brute_force_on_repetitive_random_texts(
    spark, monkeypatch, width
):
    monkeypatch.setattr(substrings, "WINDOWS_AT_ONCE", 500)
    rng = random.Random(width)
    texts = {n: " ".join(rng.choices("aab", k=rng.randint(0, 60))) for n in range(200)}
    result = repeated_passages(spark, {"documents": documents(spark, texts)}, width)
    assert_rows(result, reference_substring_dedup(texts, width))


def test_duplicate_span_boundaries(spark, spread_out):
    passage = prose(0, 60).split()
    texts = {
        1: " ".join(passage * 2),
        2: " ".join(["x", *passage[:49], "x"]),
        3: "First line\n\n" + "\t".join(passage[:50]) + "  last\nline ",
        4: " ".join(passage).upper(),
        **{
            n: " ".join([f"own{n}", *passage, f"own{n}", *passage[5:]])
            for n in range(5, 400)
        },
    }
    docs = documents(spark, texts)
    spans = {
        row.doc_id: list(map(tuple, row.repeats))
        for row in find_duplicate_passages(docs).collect()
    }
    assert spans == {3: [(2, 52)], **{n: [(1, 61), (62, 117)] for n in range(5, 400)}}

    deduped_texts = dict(
        remove_duplicate_passages(docs)
        .select("document.doc_id", "document.text")
        .collect()
    )
    assert [deduped_texts[n] for n in (1, 2, 3, 5)] == [
        texts[1],
        texts[2],
        "First line\n\nlast\nline ",
        "own5 own5 ",
    ]


def test_shuffle_row_count_is_independent_of_partition_count(
    spark, spread_out, monkeypatch
):
    shuffle_counts = []

    def map_tasks_spy(*args):
        shuffle_counts.append((df := materialize(map_tasks(*args))).count())
        return df

    monkeypatch.setattr(substrings, "map_tasks", map_tasks_spy)
    docs = documents(
        spark, {n: prose(n % 40) if n < 400 else "ho hum " * 900 for n in range(402)}
    )
    for num_partitions in ("4", "211"):
        with session_settings(spark, {"spark.sql.shuffle.partitions": num_partitions}):
            find_duplicate_passages(docs)
    # Expect one row per distinct window, plus one span per duplicate document.
    assert shuffle_counts == [40 * 71 + 2 + 361] * 2


def test_edge_case_rows(spark):
    result = repeated_passages(spark, {"documents": edge_case_documents(spark)})
    assert_rows(result, reference_substring_dedup(EDGE_CASE_TEXTS, 50))


def test_empty_table(spark):
    assert repeated_passages(spark, {"documents": documents(spark, {})}).collect() == []


def test_count_min_sketch_has_no_false_negatives_and_few_false_positives(spark):
    keys = spark.range(400_000).toDF("key")
    occurrences = keys.union(keys.where("key < 1000")).union(keys.selectExpr("key % 3"))
    candidates = filter_candidate_duplicates(keys, occurrences, "key")
    true_positives, false_positives = candidates.selectExpr(
        "count_if(key < 1000)", "count_if(key >= 1000)"
    ).first()
    assert true_positives == 1000 and false_positives < 1000


def test_duplicates_are_unchanged_after_shuffle_output_loss(spark):
    duplicates = find_duplicate_passages(
        documents(spark, {n: f"{prose(n)} {prose(n % 3)}" for n in range(30)})
    )
    before = sorted(duplicates.collect())
    spark_env = spark._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert sorted(duplicates.collect()) == before != []
