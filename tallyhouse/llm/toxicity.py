"""Score text toxicity by matching clauses against a weighted finite-state grammar."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, expr, min_by

from tallyhouse.llm.abuse_grammar import (
    ALPHABET,
    LINE_BREAK,
    PRIOR_WEIGHTS,
    WORD_CLASSES,
    abuse_grammar,
)
from tallyhouse.llm.batches import Columns, to_list_array, map_chunks, numbers
from tallyhouse.llm.bloom import BlockedBloomFilter
from tallyhouse.llm.logistic import fit_logistic, sigmoid
from tallyhouse.llm.simhash import near_duplicate_groups
from tallyhouse.llm.tables import bounded_sample, texts
from tallyhouse.llm.transducers import Tables
from tallyhouse.llm.words import (
    Words,
    matches_regex,
    lookup_word_indices,
    split_tokens,
    word_hashes,
)
from tallyhouse.operators.joins import HotKeys
from tallyhouse.sources.folders import materialize

# A stem is a prefix of longer words, or a whole word if it ends in a space. The two are scored
# separately, since a harmless word can be a prefix of an insult and vice versa.
STEM_LENGTHS = range(3, 10)

# Purity is the fraction of a stem's occurrences that are in toxic texts. A stem becomes a candidate
# at MIN_PURITY, and is classed as an insult rather than a slight at INSULT_PURITY.
MIN_PURITY = 0.8
INSULT_PURITY = 0.97

# A stem with this many distinct preceding words is in common use, not just in one duplicated text.
MIN_CONTEXTS = 10

# The features are the grammar's terms, the log text length and an intercept.
_PRIOR = (*PRIOR_WEIGHTS.values(), 0.0, -3.0)
_PRIOR_STRENGTH = 0.5

_WORD, _INSULT, _SLIGHT, _HARM, _END, _LINE = map(
    ALPHABET.index, ["word", "insult", "slight", "harm", "end", "line"]
)


@dataclass(frozen=True)
class ToxicityModel:
    """Learned stems and weights. Defaults to the built-in grammar with its prior weights."""

    insults: Sequence[str] = ()
    slights: Sequence[str] = ()
    weights: Sequence[float] = _PRIOR
    grammar: Tables = field(default_factory=abuse_grammar, compare=False, repr=False)


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, max_training_rows: int = 100_000
) -> ToxicityModel:
    """Learn insulting stems and the grammar's weights from ``labels`` (doc_id, toxic as 0 or 1).

    Trains on the full text of at most ``max_training_rows`` labelled documents and considers all
    their stems. Content shared by exact or near duplicates with the same label counts once. Null
    labels are ignored, and a document with several labels takes the highest. With no labels,
    returns the built-in grammar.
    """
    doc_labels = (
        labels.where("toxic IN (0, 1)")
        .groupBy("doc_id")
        .agg(expr("max(toxic) = 1 AS toxic"))
    )
    sample = broadcast(bounded_sample(doc_labels, max_training_rows))
    train_docs = _with_canonical_ids(materialize(texts(docs).join(sample, "doc_id")))
    model = _learn_stems(train_docs)

    schema = "doc_id bigint, original bigint, toxic boolean, features array<double>"
    rows = (
        map_chunks(train_docs, partial(_featurise_chunk, model), schema)
        .groupBy("original", "toxic", F.slice("features", 1, len(PRIOR_WEIGHTS)))
        .agg(
            F.min("doc_id").alias("doc_id"),
            min_by("features", "doc_id").alias("features"),
        )
        .select("doc_id", "toxic", "features")
        .toArrow()
        .sort_by("doc_id")
    )
    features = numbers(pc.list_flatten(rows["features"])).reshape(-1, len(_PRIOR))
    weights = fit_logistic(
        features, numbers(rows["toxic"]), np.array(_PRIOR), _PRIOR_STRENGTH
    )
    return replace(model, weights=tuple(weights.tolist()))


def score_toxicity(docs: DataFrame, model: ToxicityModel | None = None) -> DataFrame:
    """Score each of ``docs`` (doc_id, text) from its text alone, in one pass without a shuffle.

    Words are mapped to classes, and the composed insult, threat, negation, reported-speech and
    target transducers score every clause. The log-odds of a text are the sum over its clauses.

    Returns doc_id, score (0 to 1), n_clauses (number of matched clauses) and worst_clause (the
    highest-scoring clause, lowercased; the first on ties, null if none). Null and empty texts get
    the low baseline score of a text with no matches.
    """
    schema = "doc_id bigint, score double, n_clauses int, worst_clause string"
    return map_chunks(
        texts(docs), partial(_score_chunk, model or ToxicityModel()), schema
    )


def _with_canonical_ids(train_docs: DataFrame) -> DataFrame:
    """Add ``original`` (the duplicate group's canonical id) and ``copied`` (has duplicates)."""
    groups = near_duplicate_groups(train_docs, shingle_words=4, max_distance=4).select(
        "doc_id", col("component_id").alias("original")
    )
    duplicates = materialize(groups.where("doc_id != original"))
    canonical = duplicates.selectExpr("original AS doc_id", "original").distinct()
    return train_docs.join(
        broadcast(duplicates.union(canonical)), "doc_id", "left"
    ).withColumns(
        {
            "copied": col("original").isNotNull(),
            "original": coalesce("original", "doc_id"),
        }
    )


def _learn_stems(train_docs: DataFrame) -> ToxicityModel:
    """Select stems that predict toxicity, dropping those that only co-occur with stronger ones.

    Each text is attributed to its most predictive stem. A stem is selected if it explains at least
    two deduplicated toxic texts and more toxic than clean ones, or if the words it best matches
    occur in many contexts, most of them toxic. Only selected stems are collected to the driver.
    """
    candidates = materialize(_find_candidate_words(train_docs))
    if not (num_candidates := candidates.count()):
        return ToxicityModel()
    schema = "doc_id bigint, original bigint, toxic boolean, key bigint, context bigint"
    candidate_bigrams, _ = BlockedBloomFilter(
        candidates.select("key"), num_candidates
    ).split(map_chunks(train_docs, _extract_bigram_keys, schema), "key")
    occurrences = HotKeys(materialize(candidate_bigrams), "key", "doc_id").lookup(
        candidates
    )

    attribution_check = (
        occurrences.groupBy("doc_id", "original", "toxic")
        .agg(F.min("candidate").alias("candidate"))
        .select("candidate", "original", "toxic")
        .distinct()
        .groupBy("candidate")
        .agg(expr("count_if(toxic) > greatest(count_if(NOT toxic), 1) AS stays"))
    )
    threshold_expr = f"greatest({MIN_CONTEXTS}, {MIN_PURITY} * count(*))"
    context_check = (
        occurrences.select("candidate", "context", "toxic")
        .distinct()
        .groupBy("candidate")
        .agg(expr(f"count_if(toxic) >= {threshold_expr} AS stays"))
    )
    selected = (
        attribution_check.union(context_check)
        .where("stays")
        .select("candidate.*")
        .distinct()
    )

    insults, slights = [], []
    for row in sorted(selected.collect()):
        (insults if row.purity >= INSULT_PURITY else slights).append(row.stem)
    return ToxicityModel(tuple(insults), tuple(slights))


def _find_candidate_words(train_docs: DataFrame) -> DataFrame:
    """Return the ``key`` and best ``candidate`` stem of each word matching a mostly toxic stem.

    Candidates sort most predictive first: by their margin of toxic occurrences, then longest first.
    """
    schema = "word string, key bigint, toxic bigint, clean bigint"
    unique_counts = map_chunks(
        train_docs.where("NOT copied"), _count_words_by_label, schema
    )
    schema = "word string, key bigint, original bigint, toxic boolean"
    duplicate_counts = (
        map_chunks(train_docs.where("copied"), _extract_labelled_words, schema)
        .distinct()
        .selectExpr(
            "word", "key", "bigint(toxic) AS toxic", "bigint(NOT toxic) AS clean"
        )
    )
    stem_expr = "IF(length(word) > n, left(word, n), word || ' ')"
    stems_expr = f"transform(array{tuple(STEM_LENGTHS)}, n -> {stem_expr})"
    aggs = [F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")]
    words = materialize(
        unique_counts.unionByName(duplicate_counts).groupBy("word", "key").agg(*aggs)
    )
    words = words.withColumn("stem", expr(f"explode(array_distinct({stems_expr}))"))
    candidate_expr = (
        "struct(3 * clean - toxic AS doubt, -length(stem) AS brevity, stem, purity)"
    )
    return (
        words.groupBy("stem")
        .agg(*aggs)
        .withColumn("purity", expr("toxic / (toxic + clean)"))
        .where(f"toxic >= 3 AND purity >= {MIN_PURITY}")
        .selectExpr("stem", f"{candidate_expr} AS candidate")
        .join(words.select("stem", "key"), "stem")
        .groupBy("key")
        .agg(F.min("candidate").alias("candidate"))
    )


def _tokenize_chunk(chunk: pa.RecordBatch) -> Words:
    return split_tokens(
        pc.replace_substring(pc.utf8_lower(chunk["text"]), "\n", LINE_BREAK)
    )


def _first_matching_stems(vocabulary: pa.Array, stems: Sequence[str]) -> np.ndarray:
    """Return the index of each word's first matching stem, or ``len(stems)`` if none matches."""
    padded = pc.binary_join_element_wise(vocabulary, " ", "")
    lengths = pc.utf8_length(vocabulary)
    first_match = np.full(len(vocabulary), len(stems))
    for length in {len(stem.rstrip()) for stem in stems}:
        prefixes = pc.utf8_slice_codeunits(vocabulary, 0, length)
        idx = lookup_word_indices(
            pc.if_else(pc.greater(lengths, length), prefixes, padded), stems
        )
        first_match = np.where(idx >= 0, np.minimum(first_match, idx), first_match)
    return first_match


def _distinct_words(chunk: pa.RecordBatch) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the vocabulary and distinct (document index, word id) pairs for alphabetic words."""
    tokens = _tokenize_chunk(chunk)
    vocabulary, ids = tokens.vocabulary()
    pairs = np.sort(
        (tokens.owners() << 32 | ids)[matches_regex(vocabulary, r"^\pL")[ids]]
    )
    pairs = pairs[np.diff(pairs, prepend=-1) != 0]
    return vocabulary, pairs >> 32, pairs.astype(np.int32)


def _count_words_by_label(chunk: pa.RecordBatch) -> Columns:
    """Count the toxic and clean documents that contain each word."""
    vocabulary, doc_idx, word_ids = _distinct_words(chunk)
    is_toxic = numbers(chunk["toxic"])[doc_idx]
    used_ids = np.flatnonzero(np.bincount(word_ids))
    return {
        "word": vocabulary.take(used_ids),
        "key": word_hashes(vocabulary).view(np.int64)[used_ids],
        "toxic": np.bincount(word_ids[is_toxic], minlength=len(vocabulary))[used_ids],
        "clean": np.bincount(word_ids[~is_toxic], minlength=len(vocabulary))[used_ids],
    }


def _extract_labelled_words(chunk: pa.RecordBatch) -> Columns:
    """Return each document's distinct words with its canonical id and label."""
    vocabulary, doc_idx, word_ids = _distinct_words(chunk)
    return {
        "word": vocabulary.take(word_ids),
        "key": word_hashes(vocabulary).view(np.int64)[word_ids],
        "original": numbers(chunk["original"])[doc_idx],
        "toxic": numbers(chunk["toxic"])[doc_idx],
    }


def _extract_bigram_keys(chunk: pa.RecordBatch) -> Columns:
    """Return each token's hash key, with the preceding token's key as its context."""
    tokens = _tokenize_chunk(chunk)
    vocabulary, ids = tokens.vocabulary()
    keys = word_hashes(vocabulary).view(np.int64)[ids]
    doc_idx = tokens.owners()
    prev_idx = np.maximum(np.arange(len(ids)) - 1, tokens.offsets[doc_idx])
    doc_columns = {
        name: numbers(chunk[name])[doc_idx] for name in ("doc_id", "original", "toxic")
    }
    return doc_columns | {"key": keys, "context": keys[prev_idx]}


def _classify_tokens(model: ToxicityModel, tokens: Words) -> np.ndarray:
    """Return each token's class. Learned stems only reclassify plain words and slights."""
    vocabulary, ids = tokens.vocabulary()
    lexicon = {
        word: name for name, words in WORD_CLASSES.items() for word in words.split()
    }
    classes = np.array([*map(ALPHABET.index, lexicon.values()), _WORD], np.int8)
    classes = classes[lookup_word_indices(vocabulary, list(lexicon))]

    stems = [*model.insults, *model.slights]
    stem_idx = _first_matching_stems(vocabulary, stems)
    can_override = (classes == _WORD) | (classes == _SLIGHT)
    classes[can_override & (stem_idx < len(stems))] = _SLIGHT
    classes[can_override & (stem_idx < len(model.insults))] = _INSULT
    return classes[ids]


def _matched_clauses(
    model: ToxicityModel, tokens: Words
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each matching document's index and the token spans and terms of its matched clauses."""
    classes = _classify_tokens(model, tokens)
    for doc_idx in np.flatnonzero(
        tokens.totals(np.isin(classes, [_INSULT, _SLIGHT, _HARM]))
    ):
        doc_start, doc_stop = tokens.offsets[doc_idx : doc_idx + 2]
        symbols = classes[doc_start:doc_stop]
        starts = np.append(0, np.flatnonzero(np.isin(symbols[:-1], [_END, _LINE])) + 1)
        terms = np.add.reduceat(model.grammar.weigh(symbols), starts, dtype=np.int64)
        if (matched := terms.any(axis=1)).any():
            spans = doc_start + np.column_stack(
                [starts, np.append(starts[1:], len(symbols))]
            )
            yield doc_idx, spans[matched], terms[matched]


def _baseline_features(tokens: Words) -> np.ndarray:
    """Return the feature matrix with only the log length and intercept filled in."""
    features = np.zeros((len(tokens.counts), len(_PRIOR)))
    features[:, -2], features[:, -1] = np.log10(tokens.counts + 100) - 2, 1
    return features


def _featurise_chunk(model: ToxicityModel, chunk: pa.RecordBatch) -> Columns:
    tokens = _tokenize_chunk(chunk)
    features = _baseline_features(tokens)
    for doc_idx, _, terms in _matched_clauses(model, tokens):
        features[doc_idx, :-2] = terms.sum(axis=0)
    return {
        "doc_id": chunk["doc_id"],
        "original": chunk["original"],
        "toxic": chunk["toxic"],
        "features": to_list_array(features.ravel(), np.full(len(chunk), len(_PRIOR))),
    }


def _score_chunk(model: ToxicityModel, chunk: pa.RecordBatch) -> Columns:
    tokens = _tokenize_chunk(chunk)
    weights = np.array(model.weights)
    logits = _baseline_features(tokens) @ weights
    clause_counts = np.zeros(len(chunk), np.int32)
    worst_clauses = [None] * len(chunk)
    for doc_idx, spans, terms in _matched_clauses(model, tokens):
        clause_scores = terms @ weights[:-2]
        logits[doc_idx] += clause_scores.sum()
        clause_counts[doc_idx] = len(spans)
        start, stop = spans[clause_scores.argmax()]
        worst_clauses[doc_idx] = " ".join(
            numbers(tokens.values[start:stop])
        ).removesuffix(f" {LINE_BREAK}")
    return {
        "doc_id": chunk["doc_id"],
        "score": sigmoid(logits),
        "n_clauses": clause_counts,
        "worst_clause": worst_clauses,
    }
