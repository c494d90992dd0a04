"""All pages and URLs in this module are synthetic."""

import math
import random
from collections import Counter
from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import regexp_extract, regexp_replace

from tallyhouse.llm.jobs import page_languages
from tallyhouse.llm.language import BUCKETS, fit_language_model, identify_languages
from tallyhouse.llm.tables import read_table
from tallyhouse.llm.words import hash_ids
from tests.llm.corpus import (
    SYLLABLES,
    collect_by_id,
    documents,
    prose,
    table,
    with_conflicting_columns,
)
from tests.llm.plain_priors import reference_priors

TRAINING_DOCUMENTS = [
    (doc_id, prose(seed, 300, lang), lang, None, 0)
    for doc_id, (lang, seed) in enumerate(product(SYLLABLES, range(5)))
]


def page(text, declared_lang=None):
    attribute = f' lang="{declared_lang}"' if declared_lang else ""
    return f"<html{attribute}><script>{prose(0, 500)}</script><p>{text}</p></html>"


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [(None, None, "de", None, None), (77, "unlabelled", None, None, 0)]
    return fit_language_model(
        with_conflicting_columns(
            table(spark, "documents", TRAINING_DOCUMENTS + invalid_rows)
        )
    )


def test_identifies_sample_pages_without_lang_attribute(spark, sample_folder):
    pages = read_table(spark, sample_folder, "pages")
    labels_df = pages.select(
        "page_id", regexp_extract("html", 'lang="(..)"', 1).alias("truth")
    )
    tables = {
        "documents": read_table(spark, sample_folder, "documents"),
        "pages": pages.withColumn("html", regexp_replace("html", ' lang=".."', "")),
    }
    predictions = page_languages(spark, tables).join(labels_df, "page_id")
    assert (
        predictions.where("lang = truth AND declared_lang IS NULL").count()
        > 0.95 * pages.count()
    )


def test_each_signal_determines_language_when_others_are_missing(spark, model):
    sites = {
        "a.de": "de",
        "b.de": "de",
        "a.fr": "fr",
        "x.one.com": "en",
        "y.one.com": "fr",
    }
    crawl = [
        (f"http://{host}/{n}", page(prose(n, 60, lang), lang))
        for host, lang in sites.items()
        for n in range(20)
    ]
    cases = [
        ("http://a.de/", page(prose(1, 200, "fr"), "de"), "fr"),
        ("http://new.org/", page("", "EN-us"), "en"),
        ("http://new.fr/", page("12345"), "fr"),
        ("http://new.de:8080/", None, "de"),
        ("http://x.one.com/", page(""), "en"),
        ("http://y.one.com/", page("", "tlh"), "fr"),
    ]
    pages = [
        (page_id, url, html) for page_id, (url, html, *_) in enumerate(cases + crawl)
    ]
    predictions = collect_by_id(
        identify_languages(table(spark, "pages", pages), model), "page_id"
    )
    assert [predictions[n].lang for n in range(len(cases))] == [
        lang for *_, lang in cases
    ]
    assert (
        predictions[0].text_lang,
        predictions[0].declared_lang,
        predictions[0].site_lang,
    ) == ("fr", "de", "de")
    assert predictions[2].text_lang is None


def test_posteriors_match_reference(spark, model):
    def hash_trigrams(text):
        text_bytes = f" {' '.join(text.lower().replace('.', ' ').split())} ".encode()
        trigrams = [
            int.from_bytes(text_bytes[n : n + 3]) for n in range(len(text_bytes) - 2)
        ]
        return (hash_ids(np.array(trigrams)) % BUCKETS).tolist()

    def log_likelihood(text, freqs):
        probs = (
            0.99 * freqs[bucket] / freqs.total() + 0.01 / BUCKETS
            for bucket in hash_trigrams(text)
        )
        return sum(map(math.log, probs)) / 3

    def normalise(weights):
        return weights / weights.sum(axis=1, keepdims=True)

    languages = sorted(SYLLABLES)
    rng = random.Random(0)
    counts = {lang: Counter() for lang in languages}
    for _, text, lang, *_ in TRAINING_DOCUMENTS:
        counts[lang].update(hash_trigrams(text))
    crawl = []
    for n in range(90):
        host = rng.choice(
            ["a.one.de", "b.one.de", "c.two.de", "d.three.fr", "e.four.com"]
        )
        lang = rng.choice([*languages, *[host[-2:]] * 5 * (host[-2:] in languages)])
        crawl.append(
            (host, prose(n, n % 2, lang), rng.choice([None, lang, lang, "en"]))
        )

    text_probs = normalise(
        np.exp(
            [
                [log_likelihood(row[1], freqs) for freqs in counts.values()]
                for row in crawl
            ]
        )
    )
    is_declared = np.array([[row[2] == lang for lang in languages] for row in crawl])
    confusion = 0.5 + 8.5 * np.eye(3) + is_declared.T @ text_probs
    markup_likelihoods = np.where(
        is_declared.any(1)[:, None], is_declared @ (confusion / confusion.sum(0)), 1
    )
    page_probs = normalise(text_probs * markup_likelihoods)
    sites = [tuple(reversed(host.split("."))) for host, *_ in crawl]
    posteriors = normalise(page_probs * reference_priors(sites, page_probs))

    pages = [
        (n, f"http://{host}/", page(*content))
        for n, (host, *content) in enumerate(crawl)
    ]
    predictions = sorted(
        identify_languages(table(spark, "pages", pages), model).collect()
    )
    assert [row.lang for row in predictions] == [
        languages[best] for best in posteriors.argmax(1)
    ]
    assert [row.confidence for row in predictions] == pytest.approx(
        posteriors.max(1), rel=1e-4
    )


def test_training_deduplicates_documents(spark, model):
    refitted_model = fit_language_model(
        table(spark, "documents", TRAINING_DOCUMENTS + TRAINING_DOCUMENTS[:1] * 9)
    )
    assert np.array_equal(refitted_model.log_chances, model.log_chances)


def test_scores_more_languages_than_fit_in_one_pass(spark):
    words = ["".join(letters) * 3 for letters in product("abcdefg", repeat=3)][:257]
    rows = [(n, word, f"l{n:03}", None, 0) for n, word in enumerate(words)]
    pages = table(
        spark, "pages", [(n, None, f"{words[n]} " * 9) for n in (0, 255, 256)]
    )
    predictions = identify_languages(
        pages, fit_language_model(table(spark, "documents", rows))
    )
    assert [row.lang for row in sorted(predictions.collect())] == [
        "l000",
        "l255",
        "l256",
    ]


def test_edge_case_pages(spark, model):
    long_text = prose(1, 2000) + " " + prose(2, 400_000, "de")
    rows = [(1, None, None), (1, None, None), (2, "", ""), (3, "no address", long_text)]
    pages = with_conflicting_columns(table(spark, "pages", [*rows, (None, None, "x")]))
    predictions = collect_by_id(identify_languages(pages, model), "page_id")
    assert {n: row.text_lang for n, row in predictions.items()} == {
        1: None,
        2: None,
        3: "de",
    }

    [prediction] = identify_languages(table(spark, "pages", rows[:1]), model).collect()
    assert (prediction.lang, prediction.confidence) == ("de", pytest.approx(1 / 3))


def test_empty_tables(spark, model):
    assert identify_languages(table(spark, "pages", []), model).collect() == []
    pages = table(spark, "pages", [(1, "http://a.de/", page("text", "de"))])
    assert (
        identify_languages(pages, fit_language_model(documents(spark, {}))).first().lang
        == "und"
    )
