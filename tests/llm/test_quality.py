import random

import numpy as np
import pytest
from pyspark.sql.functions import avg, col

from tallyhouse.llm.jobs import document_quality
from tallyhouse.llm.priors import with_group_priors
from tallyhouse.llm.quality import score_quality
from tallyhouse.llm.tables import bounded_sample, assign_fold, read_table
from tallyhouse.sources.tables import literal_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    edge_case_documents,
    prose,
    table,
)
from tests.llm.plain_priors import reference_priors
from tests.support import values


def test_predicts_held_out_labels(spark, sample_folder):
    docs, labels = (
        read_table(spark, sample_folder, name) for name in ("documents", "labels")
    )
    scored = document_quality(
        spark, {"documents": docs, "labels": labels.where(assign_fold() > 1)}
    )
    held_out = scored.join(labels.where(assign_fold() <= 1), "doc_id")
    assert scored.count() == docs.count()
    for quality in (0, 1):
        accuracy = avg((col("keep") == bool(quality)).cast("int"))
        assert held_out.where(col("quality") == quality).agg(accuracy).first()[0] > 0.9


def test_site_prior_resolves_ambiguous_texts_with_shrinkage_for_sparse_sites(spark):
    # Use the same text for both labels so the text classifier has no signal.
    labels_by_site = {
        "https://good.test/news/": [1] * 40,
        "https://www.good.test/forum/": [0] * 30,
        "https://good.test/blog/": [1] * 40,
        "https://good.test/wiki/": [1] * 40,
        **{f"https://spam.test/{folder}/": [0] * 30 for folder in "abc"},
        "https://spam.test/new/": [],
        "https://new.test/a/": [],
    }
    rows = [
        (url, label)
        for url, labels in labels_by_site.items()
        for label in [None, *labels]
    ]
    docs = [
        (doc_id, prose(1), "en", url + "page", 0)
        for doc_id, (url, _) in enumerate(rows)
    ]
    labels = [(doc_id, label, 0) for doc_id, (_, label) in enumerate(rows)]
    docs, labels = table(spark, "documents", docs), table(spark, "labels", labels)
    scored = collect_by_id(
        document_quality(spark, {"documents": docs, "labels": labels})
    )
    scores = {
        url: scored[doc_id].score
        for doc_id, (url, label) in enumerate(rows)
        if label is None
    }

    assert scores["https://good.test/news/"] > 0.9
    assert scores["https://www.good.test/forum/"] < 0.1
    assert scores["https://spam.test/a/"] < scores["https://spam.test/new/"] < 0.2
    assert 0.4 < scores["https://new.test/a/"] < 0.6


def test_posteriors_match_reference(spark):
    rng, docs, labels = random.Random(0), [], {}
    for n in range(150):
        host, path = rng.choice("aaabcde"), rng.choice("xyz")
        quality = rng.random() < (0.9 if host < "c" and path < "z" else 0.2)
        text = (
            prose(n, 30) if rng.random() < 0.3 + 0.5 * quality else prose(n, 30).upper()
        )
        docs.append((n, text, path, host, 0))
        labels |= {n: int(quality)} if n % 3 else {}
    labels_df = table(
        spark, "labels", [(n, label, None) for n, label in labels.items()]
    )
    scored = score_quality(table(spark, "documents", docs), labels_df, "source", "lang")
    _, text_scores, site_priors, scores, _ = np.array(sorted(scored.collect())).T

    quality = np.array(
        [labels.get(n, probability) for n, probability in enumerate(text_scores)]
    )
    sites = [(host, path) for _, _, path, host, _ in docs]
    priors = reference_priors(sites, np.column_stack([1 - quality, quality]))[:, 1]
    base_odds = (sum(labels.values()) + 1) / (len(labels) - sum(labels.values()) + 1)
    odds = text_scores / (1 - text_scores) * priors / (1 - priors) / base_odds
    assert site_priors == pytest.approx(priors) and np.ptp(priors) > 0.3
    assert scores == pytest.approx(odds / (1 + odds))


def test_homogeneous_groups_get_global_prior(spark):
    rows = [
        (n, f"host{n % 10}", [1.0, 0.0] if n // 10 % 4 else [0.0, 1.0])
        for n in range(400)
    ]
    shares = literal_table(spark, rows, "id int, host string, shares array<double>")
    priors = with_group_priors(shares, ["host"], 2, "id").collect()
    assert len(priors) == 400
    assert all(row.prior == pytest.approx([0.75, 0.25], abs=0.01) for row in priors)


def test_training_sample_is_bounded_and_deterministic(spark):
    ids = spark.range(500).toDF("doc_id")
    sample = values(bounded_sample(ids, 40), "doc_id")
    assert len(sample) == 40
    assert sample == values(bounded_sample(ids.repartition(7), 40), "doc_id")


def test_drops_only_empty_documents_when_no_labels_are_valid(spark):
    labels = table(
        spark, "labels", [(5, None, None), (None, 1, 0), (2, 0, 0), (2, 1, 0)]
    )
    scored = collect_by_id(
        document_quality(
            spark, {"documents": edge_case_documents(spark), "labels": labels}
        )
    )
    assert {doc_id: row.keep for doc_id, row in scored.items()} == {
        doc_id: doc_id not in (1, 2, 3) for doc_id in EDGE_CASE_TEXTS
    }
    assert (scored[1].score, scored[8].score) == (0, 0.5)


def test_empty_tables(spark):
    scored = score_quality(
        documents(spark, {}), table(spark, "labels", []), "source", "lang"
    )
    assert scored.collect() == []
