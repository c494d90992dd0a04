"""Batch tokenisation into flat word arrays, and hashing of word sequences."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tallyhouse.llm.batches import (
    to_binary_array,
    to_list_array,
    numbers,
    counts_to_offsets,
    concat_ranges,
)

# Matches a number with its separators, or any single non-letter, non-whitespace character.
_NUMBER_OR_SYMBOL_PATTERN = r"\pN+(?:[.,/:]\pN+)*|[^\pL\pM\pN\s]"

# Any large odd number will do; this one is 2^64 divided by the golden ratio.
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


class Words:
    """Tokenised texts, with all words in order in ``values`` and words per text in ``counts``."""

    def __init__(self, values: pa.Array, counts: np.ndarray):
        self.values = values
        self.counts = counts
        self.offsets = counts_to_offsets(counts)

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum per-word values for each text."""
        sums = np.zeros(len(self.counts), np.result_type(values, np.int64))
        non_empty = self.counts > 0
        sums[non_empty] = np.add.reduceat(
            values, self.offsets[:-1][non_empty], dtype=sums.dtype
        )
        return sums

    def where(self, mask: np.ndarray) -> "Words":
        return Words(self.values.filter(pa.array(mask)), self.totals(mask))

    def vocabulary(self) -> tuple[pa.Array, np.ndarray]:
        """Return the distinct words and each word's index into them."""
        encoded = self.values.dictionary_encode()
        return encoded.dictionary, numbers(encoded.indices)

    def window_starts(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start of every ``width``-word window within a text, and the count per text."""
        counts = np.maximum(self.counts - width + 1, 0)
        return concat_ranges(self.offsets[:-1], counts), counts

    def phrases(self, starts: np.ndarray, stops: np.ndarray) -> Iterator[bytes]:
        """Return the words in each [start, stop) range, joined by single spaces."""
        joined = pc.binary_join(to_list_array(self.values, [len(self.values)]), " ")
        text = joined.view(pa.binary())[0].as_py()
        offsets = counts_to_offsets(numbers(pc.binary_length(self.values)) + 1)
        return map(
            text.__getitem__,
            map(slice, offsets[starts].data, (offsets[stops] - 1).data),
        )


class WordEncodingCache:
    """Cache of the token id lists that ``encode`` yields for an array of uncached words.

    When the words and ids exceed ``max_bytes``, the newer half (mostly rarer words) is evicted.
    """

    def __init__(
        self, encode: Callable[[pa.Array], Iterable[pa.Array]], max_bytes: int
    ):
        self._encode = encode
        self._max_bytes = max_bytes
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.uint32()))

    def ids_of(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of all texts in order, and the token count per text."""
        if self._words.nbytes + self._ids.nbytes > self._max_bytes:
            num_retained = len(self._words) // 2
            self._words, self._ids = (
                self._words[:num_retained],
                self._ids[:num_retained],
            )
        vocabulary, word_indices = words.vocabulary()

        # The extra last slot absorbs cached words that are absent from this batch (index -1).
        cache_indices = np.full(len(vocabulary) + 1, -1)
        cache_indices[lookup_word_indices(self._words, vocabulary)] = np.arange(
            len(self._words)
        )
        misses = np.flatnonzero(cache_indices[:-1] < 0)
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        new_words = vocabulary.take(misses)
        self._words, self._ids = (
            pa.concat_arrays([self._words, new_words]),
            pa.concat_arrays([self._ids, *self._encode(new_words)]),
        )
        ids = self._ids.take(cache_indices[:-1]).take(word_indices)
        return numbers(ids.flatten()), words.totals(numbers(pc.list_value_length(ids)))


def lowercase_and_replace(
    texts: pa.Array, chars: bytes, replacement: bytes
) -> pa.Array:
    """Lowercase A-Z and replace each of ``chars`` with one ASCII ``replacement`` character."""
    table = bytes.maketrans(chars, replacement * len(chars)).lower()
    codes = np.frombuffer(
        b"".join(numbers(texts.view(pa.binary()))).translate(table), np.uint8
    )
    return to_binary_array(codes, numbers(pc.binary_length(texts))).view(pa.string())


def split_words(texts: pa.Array) -> Words:
    """Split on ASCII whitespace only (spaces, tabs and line breaks)."""
    tokens = pc.ascii_split_whitespace(texts)
    words = Words(
        tokens.flatten(), numbers(pc.list_value_length(tokens)).astype(np.int64)
    )
    non_empty = numbers(pc.binary_length(words.values)) > 0
    return words if non_empty.all() else words.where(non_empty)


def split_tokens(texts: pa.Array) -> Words:
    """Split into runs of letters, numbers, and single punctuation marks or symbols."""
    return split_words(
        pc.replace_substring_regex(texts, _NUMBER_OR_SYMBOL_PATTERN, r" \0 ")
    )


def matches_regex(words: pa.Array, pattern: str) -> np.ndarray:
    return numbers(pc.match_substring_regex(words, pattern))


def lookup_word_indices(
    words: pa.Array, vocabulary: pa.Array | list[str]
) -> np.ndarray:
    """Return each word's index in ``vocabulary``, or -1 if it is absent."""
    return numbers(pc.index_in(words, pa.array(vocabulary, pa.string())).fill_null(-1))


def lookup_value_indices(values: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Return each value's index in ``keys``, or -1 if it is absent."""
    return numbers(pc.index_in(pa.array(values), pa.array(keys)).fill_null(-1)).astype(
        np.int64
    )


def word_hashes(words: pa.Array) -> np.ndarray:
    encoded = numbers(words.view(pa.binary()))
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(words))


def hash_ids(ids: np.ndarray) -> np.ndarray:
    """Hash ids to evenly distributed 32-bit values, regardless of patterns in the input."""
    return ids.astype(np.uint64) * np.uint64(_HASH_MULTIPLIER) >> 32


def rolling_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Compute a polynomial hash of each sliding window, in time independent of ``width``."""
    num_windows = max(len(hashes) - width + 1, 0)
    powers = np.cumprod(np.full(len(hashes), _HASH_MULTIPLIER, np.uint64))
    inverses = np.cumprod(
        np.full(num_windows, pow(_HASH_MULTIPLIER, -1, 1 << 64), np.uint64)
    )
    prefix_sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * powers)])
    return (
        prefix_sums[width : width + num_windows] - prefix_sums[:num_windows]
    ) * inverses
