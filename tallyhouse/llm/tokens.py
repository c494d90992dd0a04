"""Tokenize documents and split them into pieces that fit a training sequence."""

import os
import re
from collections.abc import Callable, Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from tallyhouse.llm.batches import (
    Batches,
    Columns,
    to_binary_array,
    split_batches,
    map_tasks,
    numbers,
    counts_to_offsets,
    concat_ranges,
    slice_by_weight,
)
from tallyhouse.llm.tables import texts
from tallyhouse.llm.words import WordEncodingCache, split_words

DEFAULT_TOKENIZER = "word_bpe_49k.json"

# Size limit for each worker's cache of words and their token ids.
MAX_CACHE_BYTES = 64 << 20

_CHUNK_BYTES = 6 << 20
_ENCODE_BATCH_SIZE = 1 << 17

# Fast path: most words are Latin letters plus optional trailing punctuation and can skip the costly
# tokenizer regexes. Characters are normalised individually, and BPE runs on each group separately.
_PLAIN_WORD = re.compile("([A-Za-zÀ-ÖØ-öø-ÿ]*)([!-&(-/:;?]*)")

# Per-word encoding is enabled only if it matches the tokenizer's output on this text.
_PROBE_TEXT = (
    "It's  a\tsmall Probe,\n\nof 12 wörds... ÉTÉ!? camelCase (and) Straße$%& 's"
)


def tokenize_pieces(
    docs: DataFrame,
    max_tokens: int = 2048,
    tokenizer_file: str | None = None,
    end_id: int = 0,
) -> DataFrame:
    """Tokenize ``docs`` (doc_id, text), append ``end_id`` and split into pieces of ``max_tokens``.

    Only documents over the limit are split, and only the last piece may be shorter. A null or empty
    text yields just ``end_id``. The tokenizer's JSON file is read on the driver and defaults to
    ``DEFAULT_TOKENIZER`` in the directory given by the TOKENIZER_DIR environment variable.

    Returns doc_id, piece (zero-based), start (token offset within the document), length and ids
    (little-endian uint32).
    """
    path = Path(tokenizer_file or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
    broadcast = docs.sparkSession.sparkContext.broadcast(
        {"definition": path.read_text("utf-8")}
    )
    return map_tasks(
        texts(docs),
        partial(_tokenize_batches, broadcast, max_tokens, end_id),
        "doc_id bigint, piece int, start bigint, length bigint, ids binary",
    )


class CachingEncoder:
    """Tokenizer wrapper that caches per-word encodings if words are tokenized independently."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._memo = WordEncodingCache(
            partial(_encode_strings, encode=self._encode_word), MAX_CACHE_BYTES
        )
        self._merge = self._tokenizer.model.tokenize
        self._spellings = [self._respell(chr(code)) for code in range(256)]
        probe = pa.array([_PROBE_TEXT])
        self._by_word = np.array_equal(
            self._encode_words(probe)[0], self._encode_whole(probe)[0]
        )

    def encode(self, documents: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the token count of each document."""
        return (
            self._encode_words(documents)
            if self._by_word
            else self._encode_whole(documents)
        )

    def _respell(self, character: str) -> str:
        """Normalise and pre-tokenize a character into the form the BPE merge rules expect."""
        normalizer = self._tokenizer.normalizer
        splitter = self._tokenizer.pre_tokenizer
        text = normalizer.normalize_str(character) if normalizer else character
        return (
            "".join(part for part, _ in splitter.pre_tokenize_str(text))
            if splitter
            else text
        )

    def _encode_text(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids

    def _encode_word(self, word: str) -> list[int]:
        if not (match := _PLAIN_WORD.fullmatch(word)):
            return self._encode_text(word)
        tokens = self._merge(match[1].translate(self._spellings))
        if match[2]:
            tokens += self._merge(match[2].translate(self._spellings))
        return [token.id for token in tokens]

    def _encode_whole(self, documents: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids = pa.concat_arrays(list(_encode_strings(documents, self._encode_text)))
        return numbers(ids.flatten()), numbers(pc.list_value_length(ids))

    def _encode_words(self, documents: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return self._memo.ids_of(split_words(documents))


def _encode_strings(
    strings: pa.Array, encode: Callable[[str], list[int]]
) -> Iterator[pa.Array]:
    for start, stop in slice_by_weight(
        numbers(pc.binary_length(strings)) + 8, _ENCODE_BATCH_SIZE
    ):
        yield pa.array(map(encode, numbers(strings[start:stop])), pa.list_(pa.uint32()))


def _tokenize_batches(
    shared: Broadcast, max_tokens: int, end_id: int, batches: Batches
) -> Iterator[Columns]:
    # Workers reuse broadcast values across tasks, so storing the encoder there preserves its cache.
    if "encoder" not in shared.value:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        shared.value["encoder"] = CachingEncoder(shared.value["definition"])

    for chunk in split_batches(batches, size=_CHUNK_BYTES):
        ids, counts = shared.value["encoder"].encode(chunk["text"])
        ids = np.insert(ids, counts_to_offsets(counts)[1:], end_id).astype(
            "<u4", copy=False
        )
        num_pieces = counts // max_tokens + 1
        piece_idx = concat_ranges(np.zeros(len(chunk), np.int64), num_pieces)
        lengths = np.minimum(
            np.repeat(counts + 1, num_pieces) - piece_idx * max_tokens, max_tokens
        )
        yield {
            "doc_id": np.repeat(numbers(chunk["doc_id"]), num_pieces),
            "piece": piece_idx,
            "start": piece_idx * max_tokens,
            "length": lengths,
            "ids": to_binary_array(ids, lengths),
        }
