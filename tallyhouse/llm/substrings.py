"""Remove passages duplicated from earlier documents, using a count-min sketch prefilter."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    expr,
    nvl2,
    sort_array,
    struct,
)

from tallyhouse.llm.batches import (
    Batches,
    Columns,
    to_binary_array,
    buffer_arrays,
    split_batches,
    factorize,
    map_chunks,
    map_tasks,
    numbers,
    concat_ranges,
)
from tallyhouse.llm.bloom import BlockedBloomFilter
from tallyhouse.llm.count_min import filter_candidate_duplicates
from tallyhouse.llm.tables import deduplicate_by_key, sanitise_text, texts
from tallyhouse.llm.words import rolling_hashes, split_words, word_hashes
from tallyhouse.sources.folders import materialize

WINDOW_WORDS = 50

# Number of windows a task buffers for each round of local deduplication.
WINDOWS_AT_ONCE = 1 << 19

_WINDOW_DTYPE = np.dtype([("digest", "<i8", 2), ("doc_id", "<i8"), ("start", "<i4")])


def find_duplicate_passages(
    docs: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Find passages in ``docs`` (doc_id, text) that also occur in a document with a smaller id.

    A word is a duplicate if it falls in a window of ``window_words`` consecutive words that also
    occurs in such a document. Words must match exactly; whitespace between them is ignored. Repeats
    within a document do not count, and texts shorter than one window have no duplicates.

    The first pass counts windows in a count-min sketch, keyed by their minimum n-gram hash.
    Identical windows share a key, as do long runs of adjacent windows, so each run is counted and
    looked up once. The second pass groups only the windows with an estimated count above one, by a
    128-bit digest of their words. Documents are partitioned by their minimum key to co-locate
    duplicates, and each task deduplicates locally first. A window is therefore shuffled about once
    per group of duplicate documents, and each task emits at most a few rows per digest.

    Returns doc_id and ``repeats`` for documents with duplicate passages: sorted, disjoint,
    half-open (start, stop) ranges of zero-based word positions.
    """
    docs = texts(docs)
    runs = materialize(
        map_chunks(
            docs,
            partial(_extract_key_runs, window_words),
            "doc_id bigint, key bigint, start int, windows int, first_use boolean",
        )
    )
    candidate_runs = materialize(
        filter_candidate_duplicates(
            runs.drop("first_use"), runs.where("first_use"), "doc_id"
        )
        .groupBy("doc_id")
        .agg(
            expr("collect_list(struct(start, windows)) AS runs"),
            F.min("key").alias("lowest"),
        )
    )
    bloom = BlockedBloomFilter(candidate_runs.select("doc_id"), candidate_runs.count())
    candidate_docs, _ = bloom.split(docs, "doc_id")
    colocated_docs = candidate_docs.join(candidate_runs, "doc_id").hint(
        "rebalance", "lowest"
    )
    # Sort into a total order so that a retried task deduplicates exactly the same windows.
    spans = map_tasks(
        colocated_docs.sortWithinPartitions("lowest", "doc_id"),
        partial(_deduplicate_windows_locally, window_words),
        "high bigint, low bigint, doc_id bigint, start int, stop int",
    )
    min_doc_id = F.min("doc_id").over(Window.partitionBy("high", "low"))
    duplicates = spans.withColumn("earliest", min_doc_id).where(
        "low IS NULL OR doc_id > earliest"
    )
    return _collect_document_spans(duplicates)


def remove_duplicate_passages(
    docs: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Remove the words flagged by ``find_duplicate_passages`` and their trailing whitespace.

    Returns one row per document: a ``document`` struct of the input columns with the deduplicated
    text, and ``n_removed``, the number of words removed. Unaffected texts, including nulls, pass
    through unchanged without a shuffle.
    """
    docs = deduplicate_by_key(docs)
    duplicate_spans = materialize(find_duplicate_passages(docs, window_words))
    bloom = BlockedBloomFilter(
        duplicate_spans.select("doc_id"), duplicate_spans.count()
    )
    candidate_docs, unaffected_docs = bloom.split(docs, "doc_id")
    document = struct("*").alias("document")
    # Mark the UDF nondeterministic, or a downstream filter on the text makes Spark run it twice.
    cleaned = arrow_udf(_cut, "string").asNondeterministic()(
        sanitise_text("document.text"), "repeats"
    )
    cleaned_docs = (
        candidate_docs.select("doc_id", document)
        .join(duplicate_spans, "doc_id", "left")
        .select(
            col("document").withField(
                "text", nvl2("repeats", cleaned, "document.text")
            ),
            expr(
                "coalesce(aggregate(repeats, 0L, (n, span) -> n + span.stop - span.start), 0)"
            ),
        )
    )
    return unaffected_docs.select(document, expr("0L AS n_removed")).union(cleaned_docs)


def _extract_key_runs(window_words: int, chunk: pa.RecordBatch) -> Columns:
    """Return runs of consecutive windows sharing a key, flagging each key's first run per text."""
    words = split_words(chunk["text"])
    vocabulary, ids = words.vocabulary()
    ngram_size = window_words // 3 + 1
    ngram_hashes = rolling_hashes(word_hashes(vocabulary)[ids], ngram_size)
    starts, counts = words.window_starts(window_words)
    keys = _sliding_minimum(ngram_hashes, window_words - ngram_size + 1)[starts].view(
        np.int64
    )
    doc_idx = np.repeat(np.arange(len(chunk)), counts)

    run_starts = np.flatnonzero(
        (np.diff(doc_idx, prepend=-1) != 0) | (np.diff(keys, prepend=0) != 0)
    )
    doc_idx = doc_idx[run_starts]
    keys = keys[run_starts]
    order = np.lexsort((keys, doc_idx))
    is_first_use = np.ones(len(run_starts), bool)
    is_first_use[order[1:]] = (np.diff(doc_idx[order]) != 0) | (
        np.diff(keys[order]) != 0
    )
    return {
        "doc_id": numbers(chunk["doc_id"])[doc_idx],
        "key": keys,
        "start": starts[run_starts] - words.offsets[doc_idx],
        "windows": np.diff(run_starts, append=len(starts)),
        "first_use": is_first_use,
    }


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


def _deduplicate_windows_locally(
    window_words: int, batches: Batches
) -> Iterator[Columns]:
    """Deduplicate a task's windows and yield spans keyed by digest halves for the global pass.

    Overlapping identical windows, as in a text that repeats one phrase, are merged into one span.
    Spans already known to be duplicates are keyed by (doc_id, null) instead of a digest.
    """
    candidates = map(
        partial(_extract_candidate_windows, window_words), split_batches(batches)
    )
    for windows in buffer_arrays(candidates, WINDOWS_AT_ONCE):
        group_ids, is_dup = _mark_duplicate_windows(windows)
        first_windows, spans = _merge_windows(
            windows[~is_dup], group_ids[~is_dup], window_words
        )
        yield {
            "high": first_windows["digest"][:, 0],
            "low": first_windows["digest"][:, 1],
            **spans,
        }
        _, doc_idx = factorize(windows["doc_id"][is_dup])
        first_windows, spans = _merge_windows(windows[is_dup], doc_idx, window_words)
        yield {
            "high": spans["doc_id"],
            "low": pa.nulls(len(first_windows), pa.int64()),
            **spans,
        }


def _extract_candidate_windows(window_words: int, chunk: pa.RecordBatch) -> np.ndarray:
    words = split_words(chunk["text"])
    runs = chunk["runs"].flatten()
    run_lengths = numbers(runs.field("windows"))
    doc_idx = np.repeat(
        np.arange(len(chunk)), numbers(pc.list_value_length(chunk["runs"]))
    )
    doc_idx = np.repeat(doc_idx, run_lengths)

    windows = np.empty(len(doc_idx), _WINDOW_DTYPE)
    windows["doc_id"] = numbers(chunk["doc_id"])[doc_idx]
    windows["start"] = concat_ranges(numbers(runs.field("start")), run_lengths)
    starts = words.offsets[doc_idx] + windows["start"]
    digests = b"".join(
        map(xxhash.xxh3_128_digest, words.phrases(starts, starts + window_words))
    )
    windows["digest"] = np.frombuffer(digests, "<i8").reshape(-1, 2)
    return windows


def _mark_duplicate_windows(windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Assign group ids by digest and flag windows that also occur under a smaller doc_id."""
    digests = to_binary_array(
        windows["digest"], np.full(len(windows), 2)
    ).dictionary_encode()
    group_ids = numbers(digests.indices).astype(np.int64)
    min_doc_ids = np.full(len(digests.dictionary), np.iinfo(np.int64).max)
    doc_ids = windows["doc_id"].copy()
    np.minimum.at(min_doc_ids, group_ids, doc_ids)
    return group_ids, doc_ids > min_doc_ids[group_ids]


def _merge_windows(
    windows: np.ndarray, group_ids: np.ndarray, window_words: int
) -> tuple[np.ndarray, Columns]:
    """Merge overlapping or adjacent windows per group; return (first window per span, spans)."""
    sort_keys = group_ids << 32 | windows["start"]
    order = np.argsort(sort_keys, kind="stable")
    is_span_start = np.diff(sort_keys[order], prepend=-window_words - 1) > window_words
    first_windows = windows[order[is_span_start]]
    stops = windows["start"][order[np.roll(is_span_start, -1)]] + window_words
    return first_windows, {
        "doc_id": first_windows["doc_id"],
        "start": first_windows["start"],
        "stop": stops,
    }


def _collect_document_spans(spans: DataFrame) -> DataFrame:
    """Collect each document's spans in sorted order, merging overlapping or adjacent ones."""
    starts = "filter(starts, (start, i) -> i = 0 OR start > stops[i - 1]) AS start"
    stops = "filter(stops, (stop, i) -> i + 1 = size(stops) OR stop < starts[i + 1]) AS stop"
    return (
        spans.groupBy("doc_id")
        .agg(
            *[
                sort_array(collect_list(name)).alias(f"{name}s")
                for name in ("start", "stop")
            ]
        )
        .selectExpr("doc_id", starts, stops)
        .selectExpr("doc_id", "arrays_zip(start, stop) AS repeats")
    )


def _cut(originals: pa.Array, repeats: pa.Array) -> pa.Array:
    cleaned_texts = []
    for text, spans in zip(originals.view(pa.binary()), repeats.to_pylist()):
        text = text.as_py() if spans else b""
        byte_values = np.frombuffer(b" " + text, np.uint8)
        is_space = (byte_values == 32) | (byte_values >= 9) & (byte_values <= 13)
        word_starts = np.append(
            np.flatnonzero(is_space[:-1] & ~is_space[1:]), len(text)
        )
        bounds = [
            0,
            *(word_starts[pos] for span in spans or () for pos in span.values()),
            None,
        ]
        cleaned_texts.append(
            b"".join(text[a:b] for a, b in zip(bounds[::2], bounds[1::2]))
        )
    return pa.array(cleaned_texts, pa.binary()).view(pa.string())
