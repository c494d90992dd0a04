"""Measure the divergence between the term distributions of each language's sources."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    desc,
    expr,
    lit,
    pmod,
    row_number,
    struct,
    xxhash64,
)

from tallyhouse.llm.batches import (
    Batches,
    Columns,
    split_batches,
    factorize,
    map_groups,
    map_tasks,
    numbers,
)
from tallyhouse.llm.segment_trees import SegmentForest
from tallyhouse.llm.tables import deduplicate_by_key, sanitise_text
from tallyhouse.llm.words import lowercase_and_replace, split_words
from tallyhouse.operators.joins import lookup
from tallyhouse.session import shuffle_tasks
from tallyhouse.sources.folders import materialize

# Shares are fixed-point integers in billionths, with additive smoothing over the vocabulary.
SCALE = 1000**3
SMOOTHING = 2

# Each task compares about two tiles of sources over one segment of the term ids.
SEGMENT_TERMS = 16_000
TILE_SOURCES = 64

_NON_LETTER_BYTES = bytes(code for code in range(128) if not chr(code).isalpha())
_CHUNK_BYTES = 12 << 20
_GROUP_KEYS = ["lang", "source"]


def audit_sources(
    docs: DataFrame,
    min_documents: int = 10,
    top_terms: int = 10,
    segment_terms: int = SEGMENT_TERMS,
    tile_sources: int = TILE_SOURCES,
) -> DataFrame:
    """Compare the sources of ``docs`` (doc_id, text, lang, source) within each language.

    A term is a run of lowercased ASCII letters and non-ASCII characters. A language's vocabulary
    consists of the terms in at least ``min_documents`` of its documents. Each vocabulary term gets
    a smoothed share (relative frequency) per source and for the whole language. The divergence
    between shares p and q is floor((p - q)^2 / (p + q)). All arithmetic is exact.

    Returns lang, source, part, item, value and rank (1-based, by value descending, then item):

    - part ``pair``: each other source, with the divergence summed over the vocabulary;
    - part ``term``: the source's ``top_terms`` most overrepresented terms relative to its language.

    A source's counts form a segment tree over the term ids, distributed across tasks in subtrees of
    ``segment_terms`` terms. Counts are pre-aggregated map-side, so large sources cause no skew, and
    sources are compared in tiles to scale to many sources.

    A null text, lang or source is treated as an empty string. A source with no terms still gets
    pair rows, and their value is 0 if the language's vocabulary is empty.
    """
    docs = deduplicate_by_key(docs).select(
        sanitise_text("lang"), sanitise_text("source"), sanitise_text()
    )
    schema = "lang string, source string, term string, uses bigint, documents bigint"
    sums = [F.sum(name).alias(name) for name in ("uses", "documents")]
    counts = materialize(
        map_tasks(docs, _count_terms, schema).groupBy(*_GROUP_KEYS, "term").agg(*sums)
    )
    vocabulary = (
        counts.groupBy("lang", "term")
        .agg(*sums)
        .where(col("documents") >= min_documents)
    )
    vocabulary = materialize(vocabulary.selectExpr("lang", "term", "uses AS lang_uses"))
    lang_stats = vocabulary.groupBy("lang").agg(
        count("*").alias("terms"),
        F.sum("lang_uses").alias("lang_total"),
        ceil(count("*") / segment_terms).alias("segments"),
    )
    terms = materialize(_with_term_ids(vocabulary, lang_stats))
    term_counts = materialize(counts.drop("documents").join(terms, ["lang", "term"]))
    source_stats = materialize(
        _compute_source_stats(docs, term_counts, lang_stats, tile_sources)
    )

    pairs = _rank_within_source(
        _compute_pairwise_divergence(term_counts, source_stats, terms), "pair"
    )
    overrepresented = _rank_within_source(
        _score_terms(term_counts, source_stats), "term"
    )
    return pairs.union(overrepresented.where(col("rank") <= top_terms))


def _count_terms(batches: Batches) -> Iterator[Columns]:
    for chunk in split_batches(batches, size=_CHUNK_BYTES):
        words = split_words(
            lowercase_and_replace(chunk["text"], _NON_LETTER_BYTES, b" ")
        )
        (vocabulary, term_ids), doc_indices = words.vocabulary(), words.owners()
        langs, sources = (chunk[name].dictionary_encode() for name in _GROUP_KEYS)
        packed_keys = numbers(langs.indices).astype(np.int64) << 32 | numbers(
            sources.indices
        )
        group_keys, group_ids = factorize(packed_keys)
        group_term_keys, group_term_ids = factorize(
            group_ids[doc_indices] << 32 | term_ids
        )

        doc_terms = np.sort(doc_indices << 32 | group_term_ids)
        doc_terms = doc_terms[np.diff(doc_terms, prepend=-1) != 0].astype(np.int32)
        lang_ids, source_ids = np.divmod(group_keys[group_term_keys >> 32], 1 << 32)
        yield {
            "lang": langs.dictionary.take(lang_ids),
            "source": sources.dictionary.take(source_ids),
            "term": vocabulary.take(group_term_keys.astype(np.int32)),
            "uses": np.bincount(group_term_ids),
            "documents": np.bincount(doc_terms),
        }


def _with_term_ids(vocabulary: DataFrame, lang_stats: DataFrame) -> DataFrame:
    """Assign each term an id made up of a ``segment`` and an index (``place``) within it.

    Indices are ordered by frequency. This clusters the many rare terms, so their subtrees of zeros
    and other small counts are often identical.
    """
    segment = pmod(xxhash64("term"), "segments").alias("segment")
    by_frequency = Window.partitionBy("lang", "segment").orderBy("lang_uses", "term")
    return (
        lookup(vocabulary, lang_stats, "lang")
        .select(*vocabulary.columns, segment)
        .withColumn("place", row_number().over(by_frequency) - 1)
    )


def _compute_source_stats(
    docs: DataFrame, term_counts: DataFrame, lang_stats: DataFrame, tile_sources: int
) -> DataFrame:
    """Return each source's ``total`` vocabulary term count, ``tile`` and language statistics."""
    sources = docs.select(_GROUP_KEYS).distinct()
    totals = term_counts.groupBy(_GROUP_KEYS).agg(F.sum("uses").alias("total"))
    tiles = sources.groupBy("lang").agg(ceil(count("*") / tile_sources).alias("tiles"))
    return (
        lookup(
            sources.join(totals, _GROUP_KEYS, "left"),
            tiles.join(lang_stats, "lang", "left"),
            "lang",
        )
        .fillna({"total": 0, "terms": 0, "lang_total": 0, "segments": 1})
        .withColumn("tile", pmod(xxhash64("source"), "tiles"))
    )


def _compute_pairwise_divergence(
    term_counts: DataFrame, source_stats: DataFrame, terms: DataFrame
) -> DataFrame:
    """Compute the divergence between each pair of sources, summed over their tree segments."""
    widths = terms.groupBy("lang", "segment").agg(count("*").alias("width"))
    leaves = term_counts.groupBy(*_GROUP_KEYS, "segment").agg(
        collect_list(struct("place", "uses")).alias("leaves")
    )
    partition_keys = ["lang", "segment", "first_tile", "second_tile"]
    subtrees = (
        source_stats.withColumn("segment", expr("explode(sequence(0, segments - 1))"))
        .join(widths, ["lang", "segment"], "left")
        .join(leaves, [*_GROUP_KEYS, "segment"], "left")
        .withColumn("partner", expr("explode(sequence(0, tiles - 1))"))
        .selectExpr(
            *_GROUP_KEYS,
            "segment",
            "tile",
            "least(tile, partner) AS first_tile",
            "greatest(tile, partner) AS second_tile",
            f"total + {SMOOTHING} * terms AS mass",
            "coalesce(width, 0) AS width",
            "coalesce(leaves, array()) AS leaves",
        )
        .repartition(shuffle_tasks(source_stats), *partition_keys)
    )
    schema = "lang string, source string, item string, value bigint"
    segment_divergences = map_groups(
        subtrees, partition_keys, _compare_subtrees, schema
    )
    return segment_divergences.groupBy(*_GROUP_KEYS, "item").agg(
        F.sum("value").alias("value")
    )


def _compare_subtrees(batches: Batches) -> Iterator[Columns]:
    """Compute one segment's divergence for source pairs within one tile or across two tiles."""
    trees = pa.concat_batches(list(batches))
    [metadata] = trees.drop_columns("leaves").slice(0, 1).to_pylist()
    leaves = trees["leaves"].flatten()
    tree_indices = numbers(pc.list_parent_indices(trees["leaves"]))
    counts = np.zeros((len(trees), metadata["width"]), np.int64)
    counts[tree_indices, numbers(leaves.field("place"))] = numbers(leaves.field("uses"))

    tiles, (left, right) = numbers(trees["tile"]), np.triu_indices(len(trees), 1)
    if metadata["first_tile"] != metadata["second_tile"]:
        left, right = (side[tiles[left] != tiles[right]] for side in (left, right))
    # Shares depend on a source's smoothed total, so results are only reusable per pair of totals.
    totals, total_ids = factorize(numbers(trees["mass"]))
    total_pair_ids = total_ids[left] * len(totals) + total_ids[right]

    def compute_divergence(
        pair_ids: np.ndarray, uses: np.ndarray, other_uses: np.ndarray
    ) -> np.ndarray:
        total, other_total = (
            totals[index] for index in np.divmod(pair_ids, len(totals))
        )
        p = _smoothed_shares(uses, total)
        q = _smoothed_shares(other_uses, other_total)
        return (p - q) ** 2 // (p + q)

    divergences = SegmentForest(counts).compare(
        left, right, total_pair_ids, compute_divergence
    )
    for source, item in ((left, right), (right, left)):
        yield {
            "lang": trees["lang"].take(source),
            "source": trees["source"].take(source),
            "item": trees["source"].take(item),
            "value": divergences,
        }


def _smoothed_shares(uses: np.ndarray, smoothed_total: np.ndarray) -> np.ndarray:
    """Compute smoothed shares by long division, three digits at a time, to avoid overflow."""
    quotient, remainder = 0, uses + SMOOTHING
    for _ in range(3):
        digits, remainder = np.divmod(remainder * 1000, smoothed_total)
        quotient = quotient * 1000 + digits
    return 1 + quotient


def _smoothed_share_expr(count_col: str, total_col: str) -> Column:
    """Build the SQL equivalent of ``_smoothed_shares``.

    Slower decimal arithmetic is only used where the product would overflow a bigint.
    """
    smoothed_count = f"({count_col} + {SMOOTHING})"
    smoothed_total = f"({total_col} + {SMOOTHING} * terms)"
    bigint_sql, decimal_sql = (
        f"CAST({smoothed_count} AS {dtype}) * {SCALE} DIV {smoothed_total}"
        for dtype in ("bigint", "decimal(20)")
    )
    return expr(
        f"1 + IF({smoothed_count} < {2**63 // SCALE}, {bigint_sql}, {decimal_sql})"
    )


def _score_terms(term_counts: DataFrame, source_stats: DataFrame) -> DataFrame:
    return (
        lookup(term_counts, source_stats, _GROUP_KEYS)
        .withColumns(
            {
                "p": _smoothed_share_expr("uses", "total"),
                "q": _smoothed_share_expr("lang_uses", "lang_total"),
            }
        )
        .where("p > q")
        .selectExpr(
            *_GROUP_KEYS, "term AS item", "(p - q) * (p - q) DIV (p + q) AS value"
        )
    )


def _rank_within_source(scores: DataFrame, part: str) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy(_GROUP_KEYS).orderBy(desc("value"), "item")
    )
    return scores.select(
        *_GROUP_KEYS, lit(part).alias("part"), "item", "value", rank.alias("rank")
    )
