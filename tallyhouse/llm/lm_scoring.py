"""Train a recurrent language model on a corpus and use it to score each document in full."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    expr,
    lit,
    octet_length,
    pmod,
    spark_partition_id,
    substring,
    when,
    xxhash64,
)

from tallyhouse.llm import gru
from tallyhouse.llm.batches import (
    Batches,
    Columns,
    to_binary_array,
    buffer_arrays,
    split_batches,
    from_binary_array,
    to_list_array,
    map_groups,
    map_tasks,
    numbers,
)
from tallyhouse.llm.tables import deduplicate_by_key, sanitise_text
from tallyhouse.llm.words import Words, lookup_word_indices, split_words
from tallyhouse.operators.joins import HotKeys
from tallyhouse.sources.folders import materialize

# Limits on the number and byte length of the frequent words whose counts are sent to every task.
# This avoids hot keys when joining the rest: each is under 1 / COMMON_WORDS of the training tokens.
COMMON_WORDS = 1 << 18
MAX_COMMON_BYTES = 64

# Fraction of the network's symbols reserved for whole words. The rest represent word prefixes.
WHOLE_WORD_SHARE = 0.75

# (share of documents in sixteenths, learning rate) for each training stage. Early stages are
# short, so that the per-task replicas do not diverge much before they are averaged.
TRAINING_STAGES = ((1, 0.02), (2, 0.02), (5, 0.01), (8, 0.004))

# End-of-text token. It cannot collide with a real word.
_END_TOKEN = " "

_PREFIX_LENGTH = 3
_CHUNK_BYTES = 6 << 20
_TRAINING_BUFFER_SIZE = 1 << 22
_PARTIAL_SUMS = 16


@dataclass(frozen=True)
class Vocabulary:
    """The network's symbols and the counts that convert symbol probabilities to word probabilities.

    The symbols are the first ``own_symbols`` of ``words``, then one for each of ``prefixes``,
    shared by all other words with that prefix, then one fallback symbol. ``masses`` holds each
    symbol's smoothed count, including an allowance for one unseen word.
    """

    words: pa.Array
    counts: np.ndarray
    own_symbols: int
    prefixes: list[str]
    masses: np.ndarray
    tokens: int
    distinct: int


def score_documents(
    docs: DataFrame,
    held_out: Column,
    shape: gru.NetworkShape = gru.NetworkShape(),
    common_words: int = COMMON_WORDS,
) -> DataFrame:
    """Score all ``docs`` (doc_id, text), training on the rows where ``held_out`` is not true.

    Tokens are ASCII-lowercased words followed by one end token. A GRU predicts each token's symbol
    from all preceding tokens. Frequent words have their own symbols; other words share one per
    prefix and split its probability in proportion to their counts. Training runs for one epoch in
    a few stages. In each stage every task trains a replica on its own documents and the replicas
    are averaged, so scores vary slightly with partitioning.

    Returns doc_id, held_out, n_tokens, n_known (tokens seen in training), train_tokens, score (the
    model's log10 probability of the text) and base_score (the same under a unigram model with
    add-0.5 smoothing). A null or empty text has only the end token. If there is no training data,
    every token is unknown.
    """
    docs = deduplicate_by_key(docs).select(
        col("doc_id").cast("bigint"),
        held_out.eqNullSafe(True).alias("held_out"),
        sanitise_text(),
    )
    train_texts = docs.where("NOT held_out").select("text")
    word_counts = materialize(
        map_tasks(train_texts, _count_words, "word string, uses bigint")
        .groupBy("word")
        .agg(F.sum("uses").alias("uses"))
    )
    vocabulary = _build_vocabulary(word_counts, shape, common_words)

    stages = [
        stage for stage, (share, _) in enumerate(TRAINING_STAGES) for _ in range(share)
    ]
    stage = lit(stages)[pmod(xxhash64("doc_id"), len(stages))]
    encoded = materialize(
        map_tasks(
            docs,
            partial(_encode, vocabulary),
            "doc_id bigint, held_out boolean, symbols binary, n_tokens bigint, n_known bigint, "
            "log_counts double, log_masses double, rare_words array<string>",
        ).withColumn("stage", when(col("held_out"), -1).otherwise(stage)),
        partition_by=["stage"],
    )
    weights = _train(encoded, shape, vocabulary)

    symbol_scores = map_tasks(
        encoded.select("doc_id", "symbols"),
        partial(_score_batches, shape, weights),
        "doc_id bigint, log_symbols double",
    )
    # "Rare" means not in the vocabulary sent to tasks, so a very long word can still be a hot key.
    rare_words = encoded.selectExpr("doc_id", "explode(rare_words) AS word")
    rare_word_stats = (
        HotKeys(rare_words, "word", "doc_id")
        .lookup(word_counts.hint("shuffle_hash"))
        .groupBy("doc_id")
        .agg(count("*").alias("n_rare"), expr("sum(log10(2 * uses + 1)) AS log_rare"))
    )
    log_counts = expr("log_counts + coalesce(log_rare, 0)")
    log_total = math.log10(vocabulary.tokens + 0.5 * (vocabulary.distinct + 1))
    return (
        encoded.join(symbol_scores, "doc_id")
        .join(rare_word_stats, "doc_id", "left")
        .select(
            "doc_id",
            "held_out",
            "n_tokens",
            expr("n_known + coalesce(n_rare, 0) AS n_known"),
            lit(vocabulary.tokens).cast("bigint").alias("train_tokens"),
            (log_counts - col("n_tokens") * log_total).alias("base_score"),
            (log_counts - col("log_masses") + col("log_symbols")).alias("score"),
        )
    )


def _words(chunk: pa.RecordBatch) -> Words:
    return split_words(pc.ascii_lower(chunk["text"]))


def _count_words(batches: Batches) -> Iterator[Columns]:
    for chunk in split_batches(batches, size=2 * _CHUNK_BYTES):
        words, counts = pc.value_counts(_words(chunk).values).flatten()
        yield {"word": words, "uses": counts}
        yield {"word": [_END_TOKEN], "uses": [len(chunk)]}


def _build_vocabulary(
    word_counts: DataFrame, shape: gru.NetworkShape, common_words: int
) -> Vocabulary:
    n_tokens, n_distinct, end_count = word_counts.selectExpr(
        "coalesce(sum(uses), 0)",
        "count(*)",
        f"coalesce(sum(IF(word = '{_END_TOKEN}', uses, 0)), 0)",
    ).first()
    short_words = word_counts.where(
        (col("word") != _END_TOKEN) & (octet_length("word") <= MAX_COMMON_BYTES)
    )
    top_words = _most_frequent_words(short_words, common_words)
    words = pa.concat_arrays(
        [pa.array([_END_TOKEN]), top_words["word"].combine_chunks()]
    )
    counts = np.append(end_count, numbers(top_words["uses"]))
    n_word_symbols = min(len(words), int(shape.symbols * WHOLE_WORD_SHARE))

    symbol_words = word_counts.sparkSession.createDataFrame(
        pa.table({"word": words[:n_word_symbols]})
    )
    prefixes = (
        word_counts.join(broadcast(symbol_words), "word", "left_anti")
        .groupBy(substring("word", 1, _PREFIX_LENGTH).alias("prefix"))
        .agg(expr("sum(uses + 0.5D) AS mass"))
        .orderBy(desc("mass"), "prefix")
        .take(shape.symbols - n_word_symbols - 1)
    )
    known_masses = [*(counts[:n_word_symbols] + 0.5), *(row.mass for row in prefixes)]
    masses = np.zeros(shape.symbols)
    masses[: len(known_masses) + 1] = [
        *known_masses,
        max(n_tokens + 0.5 * n_distinct - sum(known_masses), 0),
    ]
    masses[n_word_symbols:] += 0.5
    return Vocabulary(
        words,
        counts,
        n_word_symbols,
        [row.prefix for row in prefixes],
        masses,
        n_tokens,
        n_distinct,
    )


def _most_frequent_words(word_counts: DataFrame, limit: int) -> pa.Table:
    """Return up to ``limit`` words by descending count. Ties are kept or dropped together.

    The histogram is safe to collect: there are fewer than sqrt(2 * tokens) distinct counts.
    """
    histogram = (
        word_counts.groupBy("uses").count().toArrow().sort_by([("uses", "descending")])
    )
    excluded_counts = numbers(histogram["uses"])[
        np.cumsum(numbers(histogram["count"])) > limit
    ]
    top_words = word_counts.where(
        col("uses") > int(excluded_counts.max(initial=0))
    ).toArrow()
    return top_words.sort_by([("uses", "descending"), ("word", "ascending")])


def _encode(vocabulary: Vocabulary, batches: Batches) -> Iterator[Columns]:
    """Encode each text as symbols and sum its log counts, treating ``rare_words`` as unseen."""
    log_masses = np.log10(vocabulary.masses)
    end_count = vocabulary.counts[gru.END_SYMBOL]
    for chunk in split_batches(batches, size=_CHUNK_BYTES):
        words = _words(chunk)
        unique_words, ids = words.vocabulary()
        ranks = lookup_word_indices(unique_words, vocabulary.words)
        counts = np.where(ranks < 0, 0, vocabulary.counts[ranks])
        prefixes = pc.utf8_slice_codeunits(unique_words, 0, _PREFIX_LENGTH)
        prefix_ids = lookup_word_indices(prefixes, vocabulary.prefixes)
        prefix_symbols = vocabulary.own_symbols + np.where(
            prefix_ids < 0, len(vocabulary.prefixes), prefix_ids
        )
        symbols = np.where(
            (ranks >= 0) & (ranks < vocabulary.own_symbols), ranks, prefix_symbols
        )

        rare_words = words.where((ranks < 0)[ids])
        stream = np.insert(
            symbols.astype("<u2")[ids], words.offsets[1:], gru.END_SYMBOL
        )
        yield {
            "doc_id": chunk["doc_id"],
            "held_out": chunk["held_out"],
            "symbols": to_binary_array(stream, words.counts + 1),
            "n_tokens": words.counts + 1,
            "n_known": words.counts - rare_words.counts + (end_count > 0),
            "log_counts": words.totals(np.log10(counts + 0.5)[ids])
            + np.log10(end_count + 0.5),
            "log_masses": words.totals(log_masses[symbols][ids])
            + log_masses[gru.END_SYMBOL],
            "rare_words": to_list_array(rare_words.values, rare_words.counts),
        }


def _train(
    encoded: DataFrame, shape: gru.NetworkShape, vocabulary: Vocabulary
) -> np.ndarray:
    """Train by averaging replicas and return the weights. Only a few partial sums are collected."""
    weights = gru.init_network(shape, vocabulary.masses).flat
    schema = "tokens bigint, weighted binary"
    for stage, (_, learning_rate) in enumerate(TRAINING_STAGES):
        texts = encoded.where(col("stage") == stage).select("symbols")
        replicas = map_tasks(
            texts, partial(_train_replica, shape, weights, learning_rate), schema
        )
        replicas = replicas.withColumn("part", spark_partition_id() % _PARTIAL_SUMS)
        partial_sums = map_groups(
            replicas, "part", _sum_replica_weights, schema
        ).toArrow()
        for total in _sum_replica_weights(partial_sums.to_batches()):
            weights = np.frombuffer(total["weighted"][0]) / total["tokens"][0]
    return weights


def _train_replica(
    shape: gru.NetworkShape, weights: np.ndarray, rate: float, batches: Batches
) -> Iterator[Columns]:
    network = gru.Network(shape, weights)
    streams = (
        from_binary_array(chunk["symbols"], "<u2")
        for chunk in split_batches(batches, "symbols")
    )
    if n_tokens := gru.train(
        network, buffer_arrays(streams, _TRAINING_BUFFER_SIZE), rate
    ):
        yield {
            "tokens": [n_tokens],
            "weighted": [(network.flat.astype(float) * n_tokens).tobytes()],
        }


def _sum_replica_weights(batches: Batches) -> Iterator[Columns]:
    n_tokens, weighted_sum = 0, 0
    for batch in batches:
        n_tokens += sum(batch["tokens"].to_pylist())
        weighted_sum += sum(map(np.frombuffer, numbers(batch["weighted"])))
    if n_tokens:
        yield {"tokens": [n_tokens], "weighted": [weighted_sum.tobytes()]}


def _score_batches(
    shape: gru.NetworkShape, weights: np.ndarray, batches: Batches
) -> Iterator[Columns]:
    network = gru.Network(shape, weights)
    for chunk in split_batches(batches, "symbols", 2 * _CHUNK_BYTES):
        lengths = numbers(pc.binary_length(chunk["symbols"])) // 2
        log_probs = gru.log_likelihoods(
            network, from_binary_array(chunk["symbols"], "<u2"), lengths
        )
        yield {"doc_id": chunk["doc_id"], "log_symbols": log_probs / math.log(10)}
