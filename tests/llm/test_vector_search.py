import math

import numpy as np
import pytest

from tallyhouse.llm import vector_search
from tallyhouse.llm.jobs import nearest_vectors
from tallyhouse.llm.vector_search import (
    build_approximation_index,
    quantise_embeddings,
    top_k,
)
from tests.llm.corpus import table, with_conflicting_columns
from tests.support import assert_rows


def brute_force_top_k(embeddings, every, k=5):
    vectors = {
        n: [math.floor(256 * x) for x in vector] for n, vector in embeddings.items()
    }
    for query_id in (n for n in vectors if n % every == 0):
        scores = {
            n: sum(a * b for a, b in zip(vectors[query_id], vectors[n]))
            for n in vectors
        }
        top_ids = sorted(set(vectors) - {query_id}, key=lambda n: (-scores[n], n))[:k]
        yield from ((query_id, rank, n, scores[n]) for rank, n in enumerate(top_ids, 1))


@pytest.mark.parametrize("bits", [1, 6, 8])
def test_multi_block_search_with_duplicate_vectors_matches_brute_force(spark, bits):
    matrix = np.random.default_rng(bits).normal(0, 0.3, (600, 12)).astype(np.float32)
    matrix[::3] = matrix[0]
    embeddings = dict(enumerate(matrix.tolist()))
    vectors = quantise_embeddings(table(spark, "embeddings", embeddings.items()))
    index = build_approximation_index(vectors, bits, block_components=1500)
    result = top_k(index, vectors.where("vec_id % 10 = 0"), block_components=300)
    assert index.count() == 5
    assert_rows(result, brute_force_top_k(embeddings, every=10))


def test_edge_case_vectors(spark):
    valid = {
        -50: [1.0, -0.001],
        0: [],
        7: [0.5],
        100: [2.0**22, 2.0**22 + 1, 3.0],
        9: [2.0**22],
    }
    invalid = [(50, None), (1, [None, 1.0]), (2, [math.nan]), (150, [math.inf])]
    rows = [*valid.items(), *invalid, (7, [0.5]), (None, [1.0])]
    embeddings = with_conflicting_columns(table(spark, "embeddings", rows))
    assert_rows(
        nearest_vectors(spark, {"embeddings": embeddings}), brute_force_top_k(valid, 50)
    )


def test_large_components_are_scored_exactly(spark):
    # Vector 2's products exceed 64 bits but cancel out; vector 3's score would overflow a long.
    vectors = {
        0: [1.0, 0.0, 1.0, 1.0],
        1: [2.0**24],
        2: [1e30, 5.0, -1e30, 3.0],
        3: [-1e300],
    }
    vectors |= {n: [n / 10] for n in range(4, 9)}
    result = nearest_vectors(
        spark, {"embeddings": table(spark, "embeddings", vectors.items())}
    )
    assert_rows(result, brute_force_top_k(vectors, 50))
    assert_rows(result.where("rank = 1"), [(0, 1, 1, 2**40)])


def test_raises_when_result_score_overflows_long(spark):
    embeddings = table(spark, "embeddings", [(0, [1.0]), (1, [1e30])])
    with pytest.raises(Exception, match="does not fit 64 bits"):
        nearest_vectors(spark, {"embeddings": embeddings}).collect()


def test_high_dimensional_outlier_does_not_pad_other_vectors(spark):
    embeddings = {n: [n % 7 / 7, 1.0] for n in range(200)} | {1000: [0.5] * 50_000}
    vectors = quantise_embeddings(table(spark, "embeddings", embeddings.items()))
    index = build_approximation_index(vectors, block_components=1000)
    assert index.count() == 2
    assert_rows(
        top_k(index, vectors.where("vec_id % 50 = 0")),
        brute_force_top_k(embeddings, 50),
    )


def test_queries_prune_most_blocks_before_exact_scoring(spark):
    matrix = np.random.default_rng(0).normal(0, 0.3, (3000, 8))
    vectors = quantise_embeddings(
        table(spark, "embeddings", enumerate(matrix.tolist()))
    )
    index = build_approximation_index(vectors, block_components=600)
    candidate_blocks = vector_search._find_candidate_blocks(
        index, vectors.where("vec_id < 20"), 3, 600
    )
    assert index.count() == 41 and candidate_blocks.count() < 20 * 5


@pytest.mark.parametrize("rows", [[], [(0, [1.0])], [(1, [1.0]), (2, [1.0])]])
def test_no_queries_or_no_candidates(spark, rows):
    assert (
        nearest_vectors(
            spark, {"embeddings": table(spark, "embeddings", rows)}
        ).collect()
        == []
    )


def test_reranking_stops_early_once_top_k_is_final():
    accessed_rows = []

    class MatrixSpy:
        def __getitem__(self, rows):
            accessed_rows.extend(rows)
            return rows[:, None]

    query, scores = np.array([1]), np.arange(1000)
    rows, _ = vector_search._rerank_candidates(
        query, 697.0, scores + 2.0, MatrixSpy(), scores, 3
    )
    assert rows.tolist() == [999, 998, 997]
    assert accessed_rows == list(range(999, 987, -1))
