"""Group near-duplicate documents by their SimHash fingerprints."""

from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.anchors import choose_segments, find_spanning_edges
from tallyhouse.llm.batches import Columns, map_chunks, counts_to_offsets, concat_ranges
from tallyhouse.llm.clusters import find_clusters
from tallyhouse.llm.tables import texts
from tallyhouse.llm.words import split_words
from tallyhouse.operators.joins import HotKeys
from tallyhouse.sources.folders import materialize

SEED = 42


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Assign each of ``docs`` (doc_id, text) a fingerprint and a near-duplicate group.

    Fingerprints within a Hamming distance of ``max_distance`` are connected, with no false
    negatives. Fingerprints are deduplicated first, so each distinct value is searched only once.

    Returns doc_id, fingerprint (16 hexadecimal digits) and component_id, the smallest doc_id in
    the document's connected component, which may be its own. Null texts and texts with no words
    have fingerprint zero and are grouped like any other.
    """
    fingerprints = materialize(compute_fingerprints(docs, shingle_words))
    nodes = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    )
    segments = choose_segments(nodes.count(), max_distance)
    components = find_clusters(find_spanning_edges(nodes, max_distance, segments))
    return (
        HotKeys(fingerprints, "fingerprint", "doc_id")
        .lookup(nodes.join(components, "node", "left"))
        .selectExpr(
            "doc_id",
            "format_string('%016x', fingerprint) AS fingerprint",
            "coalesce(component, node) AS component_id",
        )
    )


def compute_fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """Return the doc_id and 64-bit SimHash ``fingerprint`` of each document.

    ASCII letters are lowercased, and every shingle of ``shingle_words`` words, including
    duplicates, is hashed with XXH64. A shorter text forms a single shingle. A fingerprint bit is
    set if it is set in more than half of the hashes.
    """
    fingerprint_fn = partial(_fingerprint_chunk, shingle_words)
    return map_chunks(texts(docs), fingerprint_fn, "doc_id bigint, fingerprint bigint")


def _fingerprint_chunk(shingle_words: int, chunk: pa.RecordBatch) -> Columns:
    words = split_words(pc.ascii_lower(chunk["text"]))
    has_words = words.counts > 0
    widths = np.minimum(words.counts[has_words], shingle_words)
    counts = words.counts[has_words] - widths + 1
    starts = concat_ranges(words.offsets[:-1][has_words], counts)
    shingles = words.phrases(starts, starts + np.repeat(widths, counts))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.uint64)

    fingerprints = np.zeros(len(chunk), np.uint64)
    doc_offsets = counts_to_offsets(counts)[:-1]
    for bit in range(64):
        votes = np.add.reduceat(hashes >> bit & 1, doc_offsets)
        fingerprints[has_words] |= (2 * votes > counts).astype(np.uint64) << bit
    return {"doc_id": chunk["doc_id"], "fingerprint": fingerprints.view(np.int64)}
