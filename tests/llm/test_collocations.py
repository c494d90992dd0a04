import random
import re
from collections import Counter, defaultdict

import pytest

from tallyhouse.llm import collocations, phrase_counts
from tallyhouse.llm.collocations import mine_collocations
from tallyhouse.llm.words import matches_regex, word_hashes
from tallyhouse.sources.tables import literal_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    documents,
    edge_case_documents,
    table,
)
from tests.support import assert_rows


def iter_ngrams(words, max_size):
    sizes = range(1, max_size + 1)
    return (
        tuple(words[n : n + size])
        for size in sizes
        for n in range(len(words) - size + 1)
    )


def reference_collocations(rows, top, min_count, max_words=5, percent=100):
    counts_by_lang = defaultdict(Counter)
    for text, lang in rows:
        for segment in re.split(r"[.,;:!?\x0A-\x0D]", ascii_lower(text)):
            words = re.findall(r"[^\x20\x09]+", segment)
            counts_by_lang["und" if lang is None else lang].update(
                iter_ngrams(words, max_words)
            )

    for lang, counts in counts_by_lang.items():
        n_words = sum(count for phrase, count in counts.items() if len(phrase) == 1)
        candidates = {
            phrase
            for phrase in counts
            if len(phrase) > 1 and counts[phrase] >= min_count
        }
        subsumed = {
            subphrase
            for phrase in candidates
            for subphrase in iter_ngrams(phrase, len(phrase) - 1)
            if 100 * counts[phrase] >= percent * counts[subphrase]
        }
        scored = []
        for phrase in candidates - subsumed:
            splits = [
                (k, counts[phrase[:k]], counts[phrase[k:]])
                for k in range(1, len(phrase))
            ]
            score, _, *part_counts = min(
                (1000 * counts[phrase] * n_words // (x * y), k, x, y)
                for k, x, y in splits
            )
            scored.append(
                (" ".join(phrase), counts[phrase], *part_counts, n_words, score)
            )
        scored.sort(key=lambda row: (-row[-1], -row[1], row[0].encode()))
        yield from ((lang, rank, *row) for rank, row in enumerate(scored[:top], 1))


def corpus(spark, rows):
    return table(
        spark, "documents", [(n, *row, None, None) for n, row in enumerate(rows)]
    )


def generate_phrase_corpus(seed):
    """Generate texts from a few words and phrases. A third are duplicates, so ties are common."""
    rng = random.Random(seed)
    terms = [
        "a",
        "A",
        "b",
        "c\t",
        "É",
        "é",
        "𝒵",
        "ｚ",
        "new york",
        "in new york city",
        ".",
        "\n",
    ]
    terms += ["one two three four five six", "x x x x", "\x00", "a b"]
    weights = [1 / rank for rank in range(1, len(terms) + 1)]
    texts = [
        " ".join(rng.choices(terms, weights, k=rng.randrange(40))) for _ in range(120)
    ]
    return [
        (text, rng.choice(["en", "", "und", None])) for text in texts + texts[:1] * 60
    ]


@pytest.mark.parametrize(
    "top, min_count, max_words, percent, max_visits",
    [(2000, 3, 5, 100, 10_000), (7, 4, 5, 100, 60), (30, 5, 3, 60, 10_000)],
)
def test_search_matches_brute_force_scoring(
    spark, top, min_count, max_words, percent, max_visits
):
    rows = generate_phrase_corpus(top)
    result = mine_collocations(
        corpus(spark, rows), top, min_count, max_words, percent, max_visits
    )
    assert_rows(
        result, reference_collocations(rows, top, min_count, max_words, percent)
    )


def test_matches_hand_computed_example(spark):
    # "york city" never occurs outside "new york city", and "go go" overlaps itself.
    docs = documents(
        spark, {1: "New York City. new york city, new york", 2: "new; go go go"}
    )
    assert_rows(
        mine_collocations(docs, min_count=2),
        [
            ("en", 1, "new york", 3, 4, 3, 12, 3000),
            ("en", 2, "new york city", 2, 4, 2, 12, 3000),
            ("en", 3, "go go", 2, 3, 3, 12, 2666),
        ],
    )


def test_explores_tied_bound_and_prunes_smaller_bound(spark, monkeypatch):
    trie_sizes = []

    def spy_phrase_trie(phrases):
        trie_sizes.append(len(phrases))
        return phrase_counts.PhraseTrie(phrases)

    monkeypatch.setattr(collocations, "PhraseTrie", spy_phrase_trie)
    # "rare mid" is scored first. "top pair" has that score as its upper bound and wins on count.
    text = "rare mid. " * 2 + "mid. " * 298 + "top pair. " * 300 + "the end. " * 30_000
    result = mine_collocations(documents(spark, {1: text}), top=1, min_count=2)
    assert_rows(result, [("en", 1, "top pair", 300, 300, 300, 60_902, 203_006)])
    assert trie_sizes == [1, 1, 3, 1]


def test_resolves_word_hash_collisions(spark, monkeypatch):
    def hash_with_initial_collision(words):
        return word_hashes(words) * ~matches_regex(words, "^0 ")

    monkeypatch.setattr(phrase_counts, "word_hashes", hash_with_initial_collision)
    rows = [("a b. a b. c", "en")]
    assert_rows(
        mine_collocations(corpus(spark, rows), 5, 2), reference_collocations(rows, 5, 2)
    )


def test_score_avoids_64_bit_overflow(spark):
    count = 10**15 - 1
    left = 10**15
    right = 10**15
    n_words = 10**17
    counts = literal_table(
        spark, [(count, left, right, n_words)], "a bigint, l bigint, r bigint, n bigint"
    )
    assert_rows(counts.selectExpr(collocations._score_sql("a", "l", "r")), [(99_999,)])


def test_edge_case_documents(spark):
    expected = list(
        reference_collocations(
            [(text, None) for text in EDGE_CASE_TEXTS.values()], 2000, 100
        )
    )
    assert_rows(mine_collocations(edge_case_documents(spark)), expected)
    assert expected


def test_empty_table(spark):
    assert mine_collocations(documents(spark, {})).collect() == []
