import random
from itertools import combinations

import pytest
import xxhash

from tallyhouse.llm.anchors import (
    Segment,
    choose_segments,
    split_into_segments,
    find_spanning_edges,
)
from tallyhouse.llm.clusters import find_clusters
from tallyhouse.llm.jobs import near_duplicates
from tallyhouse.llm.simhash import near_duplicate_groups
from tallyhouse.llm.tables import read_table
from tallyhouse.sources.tables import literal_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    documents,
    edge_case_documents,
    split_words,
)
from tests.support import assert_rows


def fingerprint(text):
    words = split_words(ascii_lower(text))
    shingles = [
        " ".join(words[n : n + 4]) for n in range(max(len(words) - 3, bool(words)))
    ]
    hash_bits = "".join(
        f"{xxhash.xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles
    )
    return sum(
        (2 * hash_bits[n::64].count("1") > len(shingles)) << (63 - n) for n in range(64)
    )


def reference_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}


def find_close_pairs(fingerprints, max_distance):
    pairs = combinations(fingerprints, 2)
    return [
        (a, b)
        for a, b in pairs
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
    ]


def reference_simhash_clusters(texts):
    fingerprints = {doc_id: fingerprint(text) for doc_id, text in texts.items()}
    clusters = reference_components(fingerprints, find_close_pairs(fingerprints, 4))
    return [
        (doc_id, f"{fingerprints[doc_id]:016x}", clusters[doc_id]) for doc_id in texts
    ]


def collect_spanning_links(spark, fingerprints, *args):
    rows = [(node, value - (value >> 63 << 64)) for node, value in fingerprints.items()]
    nodes = literal_table(spark, rows, "node bigint, fingerprint bigint")
    return find_spanning_edges(nodes, *args).collect()


def test_sample_clusters_match_brute_force(spark, sample_folder):
    texts = dict(
        read_table(spark, sample_folder, "documents").select("doc_id", "text").collect()
    )
    expected = reference_simhash_clusters(texts)
    assert (
        len({row[2] for row in expected})
        < len({row[1] for row in expected})
        < len(texts)
    )
    assert_rows(near_duplicates(spark, sample_folder), expected)


def test_edge_case_rows(spark, spread_out):
    assert_rows(
        near_duplicate_groups(edge_case_documents(spark)),
        reference_simhash_clusters(EDGE_CASE_TEXTS),
    )


def test_empty_table(spark):
    assert near_duplicate_groups(documents(spark, {})).collect() == []


@pytest.mark.parametrize("segments, distance", [(2, 4), (3, 4), (5, 4), (4, 6), (2, 1)])
def test_anchors_find_exactly_the_pairs_within_hamming_distance(
    spark, segments, distance
):
    rng = random.Random(segments)
    fingerprints = {}
    for pair in range(300):
        flipped_bits = rng.sample(range(64), distance + pair % 2)
        fingerprints[2 * pair] = rng.getrandbits(64)
        fingerprints[2 * pair + 1] = fingerprints[2 * pair] ^ sum(
            1 << bit for bit in flipped_bits
        )
    edges = collect_spanning_links(
        spark, fingerprints, distance, split_into_segments(segments, distance)
    )
    assert sorted(map(tuple, edges)) == find_close_pairs(fingerprints, distance)


def test_tiling_skewed_anchor_preserves_components_without_emitting_all_pairs(spark):
    rng = random.Random(0)
    dense = {sum(1 << bit for bit in rng.sample(range(40), 2)) for _ in range(400)}
    sparse = {sum(1 << bit for bit in rng.sample(range(20), 9)) for _ in range(200)}
    fingerprints = dict(enumerate(dense | sparse))
    edges = collect_spanning_links(
        spark, fingerprints, 4, split_into_segments(3, 4), 100
    )
    pairs = find_close_pairs(fingerprints, 4)
    assert reference_components(fingerprints, edges) == reference_components(
        fingerprints, pairs
    )
    assert len(edges) < len(pairs) / 10


def test_finds_connected_components_of_chain_star_and_random_graphs(spark):
    rng = random.Random(4)
    edges = [(n, n + 1) for n in range(-100, 100)] + [(n, 999) for n in range(200, 700)]
    edges += [tuple(rng.sample(range(1000, 1400), 2)) for _ in range(220)]
    result = find_clusters(
        literal_table(spark, edges, "a bigint, b bigint"), links_per_part=40
    )
    assert_rows(
        result,
        reference_components({node for edge in edges for node in edge}, edges).items(),
    )


@pytest.mark.parametrize("length", [9, 12, 16, 21, 32])
def test_every_bit_string_has_an_anchor_within_one_bit(length):
    assert all(masks[0].bit_count() <= 1 for masks in Segment(0, length, 0).routes())


def test_larger_corpora_use_fewer_longer_segments():
    segment_counts = [len(choose_segments(size, 4)) for size in (10**3, 10**7, 10**10)]
    assert segment_counts == [5, 3, 2]
