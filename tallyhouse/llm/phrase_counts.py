"""Count candidate phrases and their adjacent words in a corpus that is tokenized only once."""

from collections.abc import Iterator
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tallyhouse.llm.batches import (
    Batches,
    Columns,
    split_batches,
    factorize,
    to_list_array,
    map_tasks,
    numbers,
    concat_ranges,
)
from tallyhouse.llm.bitmaps import build_key_bitmap, probe_key_bitmap
from tallyhouse.llm.words import (
    lowercase_and_replace,
    lookup_value_indices,
    split_words,
    word_hashes,
)
from tallyhouse.sources.folders import materialize

# Phrases never span any of these characters.
PHRASE_DELIMITERS = b".,;:!?\n\v\f\r"

# Values of the side column: the preceding word, the phrase itself, or the following word.
BEFORE, ITSELF, AFTER = -1, 0, 1

_DELIMITER_ID = -1
_BLOCK_BYTES = 6 << 20
_BLOCK_SCHEMA = "stream binary, vocabulary array<struct<key: bigint, lang: string, word: string, uses: bigint>>"
# By default, Parquet buffers 100 rows (each a whole block) before checking the row group size.
_LARGE_ROW_WRITE_OPTIONS = {
    "parquet.block.size": 16 << 20,
    "parquet.page.size.row.check.min": 1,
}


class PhraseTrie:
    """A trie of phrases and all their suffixes, built from lists of word keys.

    ``nodes`` holds one list per phrase with the node ids of its suffixes, from the full phrase
    down to its last word. ``size`` is the total number of nodes.
    """

    def __init__(self, phrases: pa.ListArray):
        lengths = numbers(pc.list_value_length(phrases))
        self._keys, word_ids = factorize(numbers(phrases.flatten()))
        self._levels, self.size = [], 0
        suffix_lengths = -concat_ranges(-lengths, lengths)
        nodes = np.zeros(len(word_ids), np.int64)
        for depth in range(lengths.max()):
            active = np.flatnonzero(suffix_lengths > depth)
            edges, edge_ids = factorize(nodes[active] << 32 | word_ids[active + depth])
            nodes[active] = self.size + edge_ids
            self._levels.append((self.size, edges))
            self.size += len(edges)
        self.nodes = to_list_array(nodes, lengths)

    def find(
        self, keys: np.ndarray, stream: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the start positions and node ids of a block's matches, for each length from 1."""
        word_ids = np.append(lookup_value_indices(keys, self._keys), -1)[stream]
        starts = np.flatnonzero(word_ids >= 0)
        nodes = np.zeros(len(starts), np.int64)
        for depth, (first_node, edges) in enumerate(self._levels):
            edge_ids = lookup_value_indices(
                nodes << 32 | word_ids[starts + depth], edges
            )
            starts = starts[edge_ids >= 0]
            nodes = first_node + edge_ids[edge_ids >= 0]
            yield starts, nodes


class TokenizedCorpus:
    """``docs`` (lang, text) as a table of dictionary-encoded blocks, each with its own vocabulary.

    Each (lang, word) pair is hashed to a 64-bit ``key``. In the unlikely event of a collision on a
    key with at least ``min_count`` occurrences, the corpus is rehashed with a new seed, so all
    counts are exact. ``words`` holds key, lang, word and uses for the words that reach
    ``min_count``, and ``sizes`` holds the total word count ``n`` per lang.
    """

    def __init__(self, docs: DataFrame, min_count: int):
        key_window = Window.partitionBy("key")
        for seed in count():
            blocks = map_tasks(docs, partial(_tokenize_blocks, seed), _BLOCK_SCHEMA)
            blocks = materialize(blocks, options=_LARGE_ROW_WRITE_OPTIONS)
            entries = blocks.selectExpr("inline(vocabulary)")
            words = materialize(
                entries.groupBy("key", "lang", "word")
                .agg(F.sum("uses").alias("uses"))
                .withColumn("key_uses", F.sum("uses").over(key_window))
                .where(col("key_uses") >= min_count)
            )
            size, collisions = words.selectExpr(
                "count(*)", "count_if(key_uses > uses)"
            ).first()
            if not collisions:
                break
        self.words = words.drop("key_uses")
        word_counts = blocks.selectExpr("vocabulary.lang", "vocabulary.uses")
        word_counts = word_counts.selectExpr("inline(arrays_zip(lang, uses))")
        self.sizes = word_counts.groupBy("lang").agg(F.sum("uses").alias("n"))
        self._blocks = blocks.selectExpr("stream", "vocabulary.key AS keys")
        self._frequent = build_key_bitmap(words, size)
        self._min_count = min_count

    def count(self, trie: PhraseTrie, leeway: dict[int, np.ndarray]) -> DataFrame:
        """Return node, side, key and uses for all counts of at least ``min_count``, in one pass.

        Every node's own occurrences are counted. For each side and node, ``leeway`` is the maximum
        number of occurrences that an adjacent word may be absent from, or -1 to skip adjacent
        words. A word that exceeds this limit within a single block is pruned from that block's
        output, so it may be undercounted.
        """
        count_fn = partial(_count_in_blocks, trie, leeway, self._frequent)
        return materialize(
            map_tasks(
                self._blocks, count_fn, "node int, side int, key bigint, uses bigint"
            )
            .groupBy("node", "side", "key")
            .agg(F.sum("uses").alias("uses"))
            .where(col("uses") >= self._min_count)
        )


def _tokenize_blocks(seed: int, batches: Batches) -> Iterator[Columns]:
    for chunk in split_batches(batches, size=_BLOCK_BYTES):
        segments = pc.split_pattern(
            lowercase_and_replace(chunk["text"], PHRASE_DELIMITERS, b"\n"), "\n"
        )
        words = split_words(segments.flatten())
        langs = chunk["lang"].dictionary_encode()
        unique_words, ids = words.vocabulary()
        segment_langs = numbers(
            langs.indices.take(pc.list_parent_indices(segments))
        ).astype(np.int64)
        entries, stream = factorize(np.repeat(segment_langs, words.counts) << 32 | ids)

        lang = langs.dictionary.take(entries >> 32)
        word = unique_words.take(entries.astype(np.int32))
        keys = word_hashes(
            pc.binary_join_element_wise(str(seed), word, lang, " ")
        ).view(np.int64)
        vocabulary = pa.StructArray.from_arrays(
            [keys, lang, word, np.bincount(stream)], ["key", "lang", "word", "uses"]
        )
        stream = np.insert(
            stream.astype("<i4"), np.unique(words.offsets), _DELIMITER_ID
        )
        yield {
            "stream": [stream.tobytes()],
            "vocabulary": to_list_array(vocabulary, [len(entries)]),
        }


def _count_in_blocks(
    trie: PhraseTrie,
    leeway: dict[int, np.ndarray],
    frequent: np.ndarray,
    batches: Batches,
) -> Iterator[Columns]:
    def to_columns(
        side: int, nodes: np.ndarray, keys: np.ndarray, counts: np.ndarray
    ) -> Columns:
        return {
            "node": nodes,
            "side": np.full(len(nodes), side),
            "key": keys,
            "uses": counts,
        }

    totals = np.zeros(trie.size, np.int64)
    for stream, keys in (block for batch in batches for block in zip(*batch.columns)):
        stream, keys = np.frombuffer(stream.as_buffer(), "<i4"), numbers(keys.values)
        # The extra last element is indexed by _DELIMITER_ID (-1), so delimiters are never frequent.
        is_frequent = np.zeros(len(keys) + 1, bool)
        is_frequent[probe_key_bitmap(frequent, keys)] = True
        for length, (starts, nodes) in enumerate(trie.find(keys, stream), 1):
            occurrences = np.bincount(nodes, minlength=trie.size)
            totals += occurrences
            for side, offset in ((BEFORE, -1), (AFTER, length)):
                selected = np.flatnonzero((leeway[side] >= 0)[nodes])
                neighbours = stream[starts[selected] + offset]
                pairs = (nodes[selected] << 32 | neighbours)[is_frequent[neighbours]]
                pairs, counts = np.unique(pairs, return_counts=True)
                node, word = pairs >> 32, pairs.astype(np.int32)
                keep_mask = occurrences[node] - counts <= leeway[side][node]
                yield to_columns(
                    side, node[keep_mask], keys[word[keep_mask]], counts[keep_mask]
                )
    matched_nodes = np.flatnonzero(totals)
    yield to_columns(
        ITSELF, matched_nodes, np.zeros_like(matched_nodes), totals[matched_nodes]
    )
