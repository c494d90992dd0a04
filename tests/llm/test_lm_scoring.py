import math
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from tallyhouse.llm import gru, lm_scoring
from tallyhouse.llm.jobs import language_model_scores
from tallyhouse.llm.lm_scoring import score_documents
from tallyhouse.llm.tables import assign_fold, read_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    collect_by_id,
    documents,
    edge_case_documents,
    split_words,
)
from tests.support import physical_plan

SHAPE = gru.NetworkShape(hidden=4, classes=3, members=4)


def assert_counts(scored, texts):
    tokens = {n: [*split_words(ascii_lower(text)), None] for n, text in texts.items()}
    held_out = {n: zlib.crc32(str(n).encode()) % 5 == 1 for n in texts}
    counts = Counter(token for n in texts if not held_out[n] for token in tokens[n])
    total = counts.total()
    smoothed_total = total + 0.5 * (len(counts) + 1)
    assert scored.keys() == texts.keys()
    for n, row in scored.items():
        base_score = sum(
            math.log10((counts[token] + 0.5) / smoothed_total) for token in tokens[n]
        )
        n_known = sum(token in counts for token in tokens[n])
        assert row[1:6] == (
            held_out[n],
            len(tokens[n]),
            n_known,
            total,
            pytest.approx(base_score),
        )
        assert -math.inf < row.score < 0


@pytest.fixture
def network():
    n_params = len(gru.Network(SHAPE).flat)
    return gru.Network(SHAPE, np.random.default_rng(0).normal(0, 0.7, n_params))


def test_counts_are_exact_and_model_beats_unigram_baseline_on_holdout(
    spark, sample_folder
):
    docs = read_table(spark, sample_folder, "documents")
    scored = collect_by_id(
        score_documents(docs.repartition(3), assign_fold() == 1, common_words=2000)
    )
    assert_counts(scored, dict(docs.select("doc_id", "text").collect()))
    held_out = [row for row in scored.values() if row.held_out]
    gain = sum(row.score - row.base_score for row in held_out)
    assert gain / sum(row.n_tokens for row in held_out) > 0.2


def test_model_learns_word_order(spark):
    texts = {n: "a b a c " * 40 for n in range(300)}
    texts |= {-1: "a b a c " * 5, -2: "a b a b a c a c " * 2}
    scored = collect_by_id(score_documents(documents(spark, texts), col("doc_id") < 0))
    assert scored[-1].score > scored[-2].score + 2


def reference_log10_probability(network, symbols):
    """Return the sequence's log10 probability, applying the GRU and two-level softmax per symbol."""
    state = np.zeros(SHAPE.hidden)
    prev_symbol = gru.END_SYMBOL
    total = 0.0
    for symbol in symbols:
        input_proj = np.split(
            network.from_input @ network.embedding[prev_symbol] + network.bias[:, 0], 3
        )
        state_proj = np.split(network.from_state @ state, 3)
        reset, update = (
            1 / (1 + np.exp(-input_proj[gate] - state_proj[gate])) for gate in (0, 1)
        )
        state = update * state + (1 - update) * np.tanh(
            input_proj[2] + reset * state_proj[2]
        )
        class_id, member_id = divmod(prev_symbol := symbol, SHAPE.members)
        for weights, target in (
            (network.to_class, class_id),
            (network.to_member[class_id], member_id),
        ):
            exp_logits = np.exp(weights @ np.append(state, 1))
            total += math.log10(exp_logits[target] / exp_logits.sum())
    return total


def test_scores_match_reference_gru(spark, network, monkeypatch):
    monkeypatch.setattr(lm_scoring, "_train", lambda *_: network.flat)
    # The letters map to symbols 1 to 8, "pre..." words to symbol 9, and all other words to 10.
    training_text = " ".join(
        f"{letter} " * (12 - rank) for rank, letter in enumerate("abcdefgh")
    )
    texts = {
        1: f"{training_text} prefix prefix press",
        2: "b press unseen a h " * 20,
        3: "",
    }
    symbols = dict(zip("abcdefgh", range(1, 9)), prefix=9, press=9, unseen=10)
    emission_probs = {"prefix": 2.5 / 4.5, "press": 1.5 / 4.5}

    scored = collect_by_id(
        score_documents(documents(spark, texts), col("doc_id") > 1, SHAPE)
    )
    for n, words in ((n, text.split()) for n, text in texts.items()):
        expected = reference_log10_probability(
            network, [*map(symbols.get, words), gru.END_SYMBOL]
        )
        expected += sum(math.log10(emission_probs.get(word, 1)) for word in words)
        assert scored[n].score == pytest.approx(expected, rel=1e-5)


def test_edge_case_rows(spark):
    scored = language_model_scores(spark, {"documents": edge_case_documents(spark)})
    assert_counts(collect_by_id(scored), EDGE_CASE_TEXTS)


def test_empty_training_set(spark):
    assert score_documents(documents(spark, {}), lit(False)).collect() == []
    [row] = score_documents(documents(spark, {1: "a b"}), lit(True)).collect()
    assert (row.n_tokens, row.n_known, row.train_tokens, row.base_score) == (3, 0, 0, 0)
    assert row.score < 0


def test_next_symbol_probabilities_sum_to_one(network):
    def log_likelihood(symbols):
        stream = np.array(symbols, np.uint16)
        return gru.log_likelihoods(network, stream, np.array([len(stream)]))[0]

    probs = [
        math.exp(log_likelihood([3, 7, symbol]) - log_likelihood([3, 7]))
        for symbol in range(SHAPE.symbols)
    ]
    assert sum(probs) == pytest.approx(1, abs=1e-4)


def test_hidden_state_carries_across_windows_but_not_texts(network, monkeypatch):
    rng = np.random.default_rng(1)
    sizes = (0, 90, 7, 85)
    texts = [
        np.append(rng.integers(1, 12, n), gru.END_SYMBOL).astype(np.uint16)
        for n in sizes
    ]
    unbatched = [
        gru.log_likelihoods(network, text, np.array([len(text)]))[0] for text in texts
    ]
    monkeypatch.setattr(gru, "WINDOW", 3)
    monkeypatch.setattr(gru, "MAX_LANES", 2)
    batched = gru.log_likelihoods(
        network, np.concatenate(texts), np.array([*map(len, texts)])
    )
    assert batched == pytest.approx(unbatched, rel=1e-5)


def test_gradient_matches_finite_differences(network):
    symbols = np.array(
        [gru.END_SYMBOL, 5, 2, gru.END_SYMBOL, 11, 5, 9, gru.END_SYMBOL], np.uint16
    )

    def loss(params):
        log_probs = gru.log_likelihoods(
            gru.Network(SHAPE, params), symbols[1:], np.array([3, 4])
        )
        return -log_probs.sum() / 7

    state = np.zeros((SHAPE.hidden, 1), np.float32)
    grad, _ = gru.compute_gradient(
        network, symbols[:-1, None], symbols[1:, None], state
    )
    perturbations = 0.01 * np.eye(len(network.flat))
    numerical_grad = [
        (loss(network.flat + delta) - loss(network.flat - delta)) / 0.02
        for delta in perturbations
    ]
    assert grad.flat == pytest.approx(numerical_grad, abs=2e-4)


def test_long_word_in_every_document_is_salted_across_tasks(spark):
    docs = documents(spark, dict.fromkeys(range(200), "x" * 70 + " y"))
    scores = score_documents(docs, lit(False))
    assert "pmod(hash(doc_id" in physical_plan(scores)
    [(n_tokens, n_known, base_score)] = set(
        scores.select("n_tokens", "n_known", "base_score").collect()
    )
    assert (n_tokens, n_known, base_score) == (
        3,
        3,
        pytest.approx(3 * np.log10(200.5 / 602)),
    )
