"""Score document quality by combining a text classifier with a site-level prior."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, avg, coalesce, col, concat_ws, exp, expr

from tallyhouse.llm.batches import Columns, to_list_array, map_chunks, numbers
from tallyhouse.llm.logistic import fit_logistic
from tallyhouse.llm.priors import with_group_priors
from tallyhouse.llm.tables import bounded_sample, deduplicate_by_key, sanitise_text
from tallyhouse.llm.words import (
    Words,
    matches_regex,
    rolling_hashes,
    split_words,
    word_hashes,
)
from tallyhouse.sources.folders import materialize

# Word shape patterns. Each gives one feature: the fraction of a text's words that match it.
WORD_SHAPES = {
    "plain": r"^\p{Ll}+$",
    "capitalised": r"^\p{Lu}\p{Ll}",
    "shouted": r"\p{Lu}\p{Lu}",
    "without_letters": r"^\PL+$",
    "with_digits": r"\pN",
    "with_symbols": r"""[^\pL\pM\pN.,;:!?'"()-]""",
    "with_piled_marks": r"[^\pL\pM\pN]{2}",
    "ending_a_sentence": r"\pL[.!?]$",
    "short": r"^.{1,3}$",
    "long": r"^.{16}",
}

# N-gram lengths. Each gives one feature: the rate of repeated n-grams within a text.
PHRASE_LENGTHS = (1, 2, 5)

# The three extra features are the consecutive duplicate word rate, 1 / sqrt(word count), and an
# intercept.
FEATURES = len(WORD_SHAPES) + len(PHRASE_LENGTHS) + 3

_RIDGE = 0.1


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    host: Column | str = "host",
    path: Column | str = "path",
    threshold: float = 0.5,
    max_training_rows: int = 100_000,
) -> DataFrame:
    """Estimate the probability that each of ``docs`` (doc_id, text) is high quality.

    Fits a logistic regression on document-level word shape and repetition features, using at most
    ``max_training_rows`` documents labelled 0 or 1 in ``labels`` (doc_id, quality). Predictions
    for all documents, or labels where available, are summed by ``host`` and by ``path`` within
    each host. Hierarchical empirical Bayes shrinks each path toward its host and each host toward
    the corpus, with stronger shrinkage for smaller groups. The result is the prior for the
    document's own evidence, so the site mainly affects documents the classifier is unsure about.

    Returns doc_id, text_score (classifier only), site_prior, score and keep (score is at least
    ``threshold``). Texts with no words score 0. A null host or path is grouped like any other
    value. Null labels are ignored and duplicate labels are averaged. If there are no labels, every
    non-blank text scores 0.5.
    """
    site_cols = [concat_ws("", host).alias("host"), concat_ws("", path).alias("path")]
    features_df = map_chunks(
        deduplicate_by_key(docs).select(
            col("doc_id").cast("bigint"), *site_cols, sanitise_text()
        ),
        _featurise_chunk,
        "doc_id bigint, host string, path string, blank boolean, features array<double>",
    )
    mean_labels = (
        labels.where("quality IN (0, 1)")
        .groupBy("doc_id")
        .agg(avg("quality").alias("label"))
    )
    features_df = materialize(features_df.join(mean_labels, "doc_id", "left"))
    non_blank = features_df.where("NOT blank")

    weights, base_logit = _fit_classifier(
        non_blank.where("label IS NOT NULL"), max_training_rows
    )
    logit = " + ".join(
        f"{weight}D * features[{index}]" for index, weight in enumerate(weights)
    )
    quality_prob = coalesce("label", _sigmoid_expr(col("logit")))
    predictions = non_blank.withColumn("logit", expr(logit)).select(
        "doc_id",
        "host",
        "path",
        "logit",
        array(1 - quality_prob, quality_prob).alias("shares"),
    )

    site_logit = expr("ln(prior[1] / prior[0])")
    scored = with_group_priors(predictions, ["host", "path"], 2, "doc_id").select(
        "doc_id",
        _sigmoid_expr(col("logit")).alias("text_score"),
        expr("prior[1] AS site_prior"),
        _sigmoid_expr(col("logit") - base_logit + site_logit).alias("score"),
    )
    blank = features_df.where("blank").selectExpr(
        "doc_id", "0D AS text_score", "0D AS score"
    )
    return scored.unionByName(blank, allowMissingColumns=True).withColumn(
        "keep", col("score") >= threshold
    )


def _fit_classifier(labelled: DataFrame, max_rows: int) -> tuple[list[float], float]:
    """Fit the classifier and return its weights and the training sample's base-rate log-odds."""
    sample = bounded_sample(labelled.select("doc_id", "features", "label"), max_rows)
    rows = sample.toArrow().sort_by("doc_id")
    features = numbers(rows["features"].combine_chunks().flatten()).reshape(
        -1, FEATURES
    )
    labels = numbers(rows["label"])
    weights = fit_logistic(features, labels, np.zeros(FEATURES), _RIDGE)
    return weights.tolist(), math.log((labels.sum() + 1) / ((1 - labels).sum() + 1))


def _sigmoid_expr(logit: Column) -> Column:
    return 1 / (1 + exp(-logit))


def _featurise_chunk(chunk: pa.RecordBatch) -> Columns:
    words = split_words(chunk["text"])
    return {
        **{name: chunk[name] for name in ("doc_id", "host", "path")},
        "blank": words.counts == 0,
        "features": to_list_array(
            _extract_features(words).ravel(), np.full(len(chunk), FEATURES)
        ),
    }


def _extract_features(words: Words) -> np.ndarray:
    """Return a feature matrix with one row per text and ``FEATURES`` columns in [0, 1]."""
    vocabulary, ids = words.vocabulary()
    doc_indices = words.owners()
    hashes = word_hashes(vocabulary)[ids]
    repeats_previous = np.zeros(len(ids), bool)
    repeats_previous[1:] = (ids[1:] == ids[:-1]) & (doc_indices[1:] == doc_indices[:-1])
    counts = [
        *[
            words.totals(matches_regex(vocabulary, shape)[ids])
            for shape in WORD_SHAPES.values()
        ],
        *[_count_repeated_phrases(words, hashes, length) for length in PHRASE_LENGTHS],
        words.totals(repeats_previous),
    ]
    sizes = np.maximum(words.counts, 1)
    return np.column_stack(
        [*(count / sizes for count in counts), sizes**-0.5, np.ones(len(sizes))]
    )


def _count_repeated_phrases(
    words: Words, hashes: np.ndarray, length: int
) -> np.ndarray:
    """Count the n-grams of ``length`` words in each text that duplicate an earlier one."""
    starts, counts = words.window_starts(length)
    doc_bits = len(counts).bit_length()
    doc_indices = np.repeat(np.arange(len(counts), dtype=np.uint64), counts)
    ngram_keys = rolling_hashes(hashes, length)[starts] >> doc_bits
    ngram_keys = np.sort(doc_indices << (64 - doc_bits) | ngram_keys)
    repeats = doc_indices[1:][ngram_keys[1:] == ngram_keys[:-1]]
    return np.bincount(repeats.astype(np.int64), minlength=len(counts))
