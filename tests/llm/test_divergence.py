import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from tallyhouse.llm import divergence
from tallyhouse.llm.divergence import audit_sources
from tallyhouse.llm.segment_trees import SegmentForest
from tallyhouse.sources.tables import literal_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    documents,
    edge_case_documents,
    prose,
    table,
)
from tests.support import assert_rows


def reference_divergence(rows, min_documents, top_k=10):
    languages = defaultdict(lambda: defaultdict(list))
    for text, lang, source in rows:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", ascii_lower(text))
        languages[lang or ""][source or ""].append(terms)

    def compute_shares(texts, vocab):
        counts = Counter(term for terms in texts for term in terms if term in vocab)
        smoothed_total = counts.total() + 2 * len(vocab)
        return counts, {
            term: 1 + 10**9 * (counts[term] + 2) // smoothed_total for term in vocab
        }

    def term_divergence(p, q):
        return (p - q) ** 2 // (p + q)

    for lang, sources in languages.items():
        texts = [terms for source_texts in sources.values() for terms in source_texts]
        doc_freq = Counter(term for terms in texts for term in set(terms))
        vocab = {term for term in doc_freq if doc_freq[term] >= min_documents}
        _, overall = compute_shares(texts, vocab)
        profiles = {
            source: compute_shares(source_texts, vocab)
            for source, source_texts in sources.items()
        }
        for source, (counts, p) in profiles.items():
            others = {other: q for other, (_, q) in profiles.items() if other != source}
            pairs = {
                other: sum(term_divergence(p[t], q[t]) for t in vocab)
                for other, q in others.items()
            }
            terms = {
                t: term_divergence(p[t], overall[t])
                for t in counts
                if p[t] > overall[t]
            }
            for part, scores, limit in (("pair", pairs, None), ("term", terms, top_k)):
                ranked = sorted(
                    (-score, item.encode()) for item, score in scores.items()
                )
                for rank, (score, item) in enumerate(ranked[:limit], 1):
                    yield lang, source, part, item.decode(), -score, rank


def corpus(spark, rows):
    return table(spark, "documents", [(n, *row, None) for n, row in enumerate(rows)])


def test_matches_hand_computed_example(spark):
    rows = [("A a-b", "en", "x"), ("b_a9B b", "en", "y"), ("rare", "en", "z")]
    # The smoothed counts of a and b are 4:3 in x, 3:5 in y, 2:2 in z and 5:6 for the whole language.
    assert_rows(
        audit_sources(corpus(spark, rows), min_documents=2).where("source != 'y'"),
        [
            ("en", "x", "pair", "y", 40_768_194 + 36_622_275, 1),
            ("en", "x", "pair", "z", 4_761_904 + 5_494_505, 2),
            ("en", "x", "term", "a", 13_315_798, 1),
            ("en", "z", "pair", "y", 17_857_142 + 13_888_888, 1),
            ("en", "z", "pair", "x", 4_761_904 + 5_494_505, 2),
        ],
    )


@pytest.mark.parametrize("segment_terms, tile_sources", [(16_000, 64), (7, 3)])
def test_skewed_sources_match_reference(spark, spread_out, segment_terms, tile_sources):
    rng, rows = random.Random(1), []
    for n in range(240):
        lang = rng.choice(["en", "de", "fr"])
        source = (
            "hot" if n % 3 == 0 else rng.choice([None, "", "é", "𝒵", "ｚ", *"abcdef"])
        )
        rows.append(
            (prose(n, rng.randrange(80), lang), lang if n % 7 else None, source)
        )
    rows += [
        (prose(1), "en", duplicate_source)
        for duplicate_source in ("twin", "other twin")
    ]
    rows += [
        ("12 34", "en", "wordless"),
        (None, "en", "null"),
        ("x", "fi", "a"),
        ("y", "fi", "b"),
    ]
    result = audit_sources(corpus(spark, rows), 3, 10, segment_terms, tile_sources)
    assert_rows(result, reference_divergence(rows, 3))


def test_edge_case_rows(spark):
    docs = edge_case_documents(spark)
    docs = docs.withColumn("source", (docs["doc_id"] > 5).cast("string"))
    rows = [
        (text, None, str(doc_id > 5).lower())
        for doc_id, text in EDGE_CASE_TEXTS.items()
    ]
    assert_rows(audit_sources(docs, min_documents=1), reference_divergence(rows, 1))


def test_empty_table(spark):
    assert audit_sources(documents(spark, {})).collect() == []


def test_identical_subtrees_are_deduplicated_and_evaluated_once():
    counts = np.tile([[1, 0, 0, 0], [0, 0, 1, 0], [1, 0, 0, 0]], 256)
    forest, evaluated = SegmentForest(counts), []

    def compute_cost(cost_keys, left, right):
        evaluated.extend(zip(cost_keys, left, right))
        return 10 * left + right

    sums = forest.compare(
        np.array([0, 2]), np.array([1, 1]), np.array([0, 0]), compute_cost
    )
    assert sums.tolist() == [11 * 256] * 2
    assert sorted(evaluated) == [(0, 0, 0), (0, 0, 1), (0, 1, 0)]
    assert forest.roots[0] == forest.roots[2] and {
        len(level) for level in forest.levels
    } == {2}


def test_smoothed_shares_avoid_int64_overflow(spark):
    cases = [
        (count, 3 * count + 7, 5) for count in (0, 9_223_372_033, 9_223_372_035, 10**15)
    ]
    expected = [
        1 + 10**9 * (count + 2) // (total + 2 * n_terms)
        for count, total, n_terms in cases
    ]
    counts, totals, n_terms = np.array(cases).T
    assert (
        divergence._smoothed_shares(counts, totals + 2 * n_terms).tolist() == expected
    )
    df = literal_table(spark, cases, "uses bigint, total bigint, terms bigint")
    assert_rows(
        df.select(divergence._smoothed_share_expr("uses", "total")), zip(expected)
    )
