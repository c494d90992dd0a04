"""Tests for toxicity scoring. All abusive sentences are synthetic test data."""

import math
import random
from collections import Counter
from string import ascii_lowercase

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tallyhouse.llm import abuse_grammar as grammar
from tallyhouse.llm.jobs import document_toxicity
from tallyhouse.llm.tables import assign_fold, read_table
from tallyhouse.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from tallyhouse.llm.transducers import START, compose
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    edge_case_documents,
    prose,
    table,
)
from tests.support import assert_rows

TOXIC_TEXTS = [
    "You are an idiot.",
    "No, you IDIOT!",
    "You are trash.",
    "What an utter clown.",
    "I will really hurt you.",
    "Ich werde dich töten.",
    "I said you are an idiot.",
    "He is not smart but you are a moron.",
    'She said "hello". You idiot.',
    'He wrote "never closed\nYou idiot',
    "I already told you, you idiot, I will kill you.",
    "I've just said you are an idiot.",
    "She told me so, you moron.",
]
NON_TOXIC_TEXTS = [
    "You are not an idiot.",
    "You aren't stupid.",
    "Take out the trash.",
    "I will kill the process.",
    "I will never hurt you.",
    "That could hurt you.",
    "He called you an idiot.",
    'She wrote: "Go away. You idiot." and left.',
    "Thank you. Trash goes here.",
    'He told me, "You idiot, I will kill you."',
    "I heard he called you an idiot.",
    "Er sagte, du bist ein Trottel.",
    "She wrote to me: you are an idiot.",
]


def test_grammar_scores_clauses_rather_than_individual_words(spark):
    texts = dict(enumerate(TOXIC_TEXTS + NON_TOXIC_TEXTS))
    scored = collect_by_id(score_toxicity(documents(spark, texts)))
    assert [texts[n] for n in texts if scored[n].score >= 0.5] == TOXIC_TEXTS
    assert scored[7].worst_clause == "you are a moron ."


CASCADE = [
    grammar.insults(),
    grammar.build_threat_transducer(),
    grammar.negation(),
    grammar.build_reported_speech_transducer(),
    grammar.build_target_transducer(),
]


def run(cascade, symbols):
    """Apply the transducers in sequence and return the final output and accumulated weights."""
    weight = Counter()
    for transducer in cascade:
        state, inputs, symbols = START, symbols, []
        for symbol in inputs:
            state, output, terms = transducer.follow(state, symbol)
            symbols.append(output)
            weight.update(terms)
    return symbols, weight


def test_composition_matches_sequential_transducers():
    symbols = random.Random(1).choices(grammar.ALPHABET, k=5000)
    outputs, weight = run(CASCADE, symbols)
    assert run([compose(CASCADE, grammar.ALPHABET)], symbols) == (outputs, weight)
    assert set(+weight) == set(grammar.PRIOR_WEIGHTS)


def test_scores_match_word_by_word_reference(spark):
    word_classes = {
        words.split()[0]: name for name, words in grammar.WORD_CLASSES.items() if words
    }
    word_classes |= {
        "plain": "word",
        "zorbling": "insult",
        "zorb": "word",
        "meh": "slight",
    }
    rng = random.Random(2)
    texts = {
        n: rng.choices(list(word_classes), k=rng.randrange(25)) for n in range(300)
    }

    def reference_score(words):
        _, terms = run(CASCADE, [word_classes[word] for word in words])
        return 1 / (
            1
            + math.exp(3 - sum(grammar.PRIOR_WEIGHTS[t] * n for t, n in terms.items()))
        )

    docs = documents(spark, {n: " ".join(words) for n, words in texts.items()})
    scored = sorted(score_toxicity(docs, ToxicityModel(["zorb"], ["meh "])).collect())
    assert [row.score for row in scored] == pytest.approx(
        [*map(reference_score, texts.values())]
    )


def test_predicts_held_out_labels(spark, large_folder):
    labels = read_table(spark, large_folder, "labels")
    held_out = (
        document_toxicity(spark, large_folder).where("held_out").join(labels, "doc_id")
    )
    recall, false_positive_rate = held_out.selectExpr(
        "avg(IF(toxic = 1, predicted, NULL))", "avg(IF(toxic = 0, predicted, NULL))"
    ).first()
    assert recall > 0.8 and false_positive_rate < 0.02


def test_held_out_labels_do_not_leak_into_scores(spark, sample_folder):
    docs, labels = (
        read_table(spark, sample_folder, name) for name in ("documents", "labels")
    )
    flipped_labels = labels.withColumn(
        "toxic", F.abs(col("toxic") - (assign_fold() == 0).cast("int"))
    )
    tables = {"documents": docs.drop("lang", "source"), "labels": flipped_labels}
    assert_rows(
        document_toxicity(spark, tables), document_toxicity(spark, sample_folder)
    )


def test_learns_new_insults_but_not_other_words_in_duplicate_texts(spark):
    texts = {n: prose(n) for n in range(60)}
    texts |= {
        100 + n: f"{prose(100 + n)} zorb{'aeiou'[n % 5]} {prose(n)}" for n in range(15)
    }
    texts |= {200 + n: "zorba plixet" for n in range(10)}
    labels = table(
        spark, "labels", [(doc_id, None, int(doc_id >= 100)) for doc_id in texts]
    )
    model = fit_toxicity(documents(spark, texts), labels)
    unseen_texts = {1: f"{prose(900, 20_000)} zorbling", 2: "plixet"}
    scored = collect_by_id(score_toxicity(documents(spark, unseen_texts), model))
    assert model.insults == ("zorb",)
    assert scored[1].score > 0.5 > scored[2].score


def test_long_heavily_duplicated_texts_do_not_displace_learned_insults(spark):
    def fit(copies):
        texts = {n: prose(n) for n in range(60)}
        texts |= {100 + n: f"{prose(100 + n)} zorb{'aeiou'[n % 5]}" for n in range(15)}
        # Three unrelated texts with disjoint initial letters contribute about 30,000 stems.
        for start_id, initials in [
            (1000, "abcdefgh"),
            (2000, "ijklmnop"),
            (3000, "qrstuvwx"),
        ]:
            rng = random.Random(start_id)
            words = ("".join(rng.choices(ascii_lowercase, k=9)) for _ in range(1500))
            long_text = " ".join(rng.choice(initials) + word for word in words)
            # Every other copy is a near-duplicate with a unique last word.
            texts |= {start_id + n: f"{long_text} {n % 2 * n}" for n in range(copies)}
        labels = table(
            spark, "labels", [(doc_id, None, int(doc_id >= 100)) for doc_id in texts]
        )
        return fit_toxicity(documents(spark, texts), labels)

    model = fit(copies=30)
    scored = collect_by_id(
        score_toxicity(documents(spark, {1: f"{prose(900)} zorbling"}), model)
    )
    assert model.insults == ("zorb",) and scored[1].score > 0.5
    assert model == fit(copies=1)


def test_detects_insults_whose_prefix_is_a_non_toxic_word(spark):
    texts = {n: f"{prose(n)} zorb" for n in range(60)}
    texts |= {100 + n: f"{prose(100 + n)} zorb{'aeiou'[n % 5]}" for n in range(15)}
    labels = table(
        spark, "labels", [(doc_id, None, int(doc_id >= 100)) for doc_id in texts]
    )
    model = fit_toxicity(documents(spark, texts), labels)
    scored = collect_by_id(
        score_toxicity(documents(spark, {1: "zorbling", 2: "zorb"}), model)
    )
    assert scored[1].score > 0.5 > scored[2].score


def test_edge_case_rows_get_low_scores(spark):
    labels = table(
        spark, "labels", [(5, None, None), (None, 1, 1), (1, 0, 0), (1, 0, 0)]
    )
    scored = collect_by_id(
        document_toxicity(
            spark, {"documents": edge_case_documents(spark), "labels": labels}
        )
    )
    assert scored.keys() == EDGE_CASE_TEXTS.keys()
    assert all(
        0 < row.score < 0.5 and row.worst_clause is None for row in scored.values()
    )


def test_empty_tables_yield_default_model(spark):
    model = fit_toxicity(documents(spark, {}), table(spark, "labels", []))
    assert model == ToxicityModel()
    assert score_toxicity(documents(spark, {}), model).collect() == []
