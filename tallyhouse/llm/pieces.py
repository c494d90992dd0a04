"""Encode documents and decode token ids, matching the SentencePiece library's output exactly."""

import os
from collections.abc import Iterator
from functools import cached_property, partial
from itertools import count, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession

from tallyhouse.llm.backtracking import BacktrackingTokenizer
from tallyhouse.llm.batches import (
    Batches,
    Columns,
    to_binary_array,
    split_batches,
    from_binary_array,
    to_list_array,
    map_tasks,
    numbers,
    counts_to_offsets,
    concat_ranges,
    slice_by_weight,
)
from tallyhouse.llm.piece_model import (
    BYTE,
    CONTROL,
    NORMAL,
    SPACE_MARK,
    UNKNOWN,
    USER_DEFINED,
    PieceModel,
    read_piece_model,
)
from tallyhouse.llm.respelling import CharacterMap, longest_match_pattern
from tallyhouse.llm.tables import deduplicate_by_key, texts
from tallyhouse.llm.words import WordEncodingCache, Words, lookup_word_indices

DEFAULT_MODEL = "piece_bpe_32k.model"

# Size limit for each worker's cache of words and their token ids.
MAX_CACHE_BYTES = 48 << 20

_CHUNK_BYTES = 4 << 20
_ENCODE_BATCH_SIZE = 1 << 17
_DECODE_BATCH_SIZE = 1 << 20

# Sentinel bytes that never occur in valid UTF-8. 0xFF is a placeholder for a control token until
# the surrounding bytes are decoded, and 0xFE replaces a real 0xFF byte token to avoid a clash.
_CONTROL_BYTE, _STRAY_BYTE = 0xFF, 0xFE
_INVALID_BYTE_REPLACEMENTS = {
    0xDC00 + byte: "�" * (byte != _CONTROL_BYTE) for byte in range(128, 256)
}


def encode_texts(
    docs: DataFrame, model_file: str | None = None, decode: bool = False
) -> DataFrame:
    """Encode ``docs`` (doc_id, text) as token ids, without BOS/EOS tokens and without a shuffle.

    Texts are normalised using the model's settings, then split around user-defined pieces and at
    boundaries that no piece can span. Each worker encodes each distinct segment once, using
    ``backtracking``. Out-of-vocabulary characters fall back to byte tokens; if the model has none,
    each run of such characters becomes one unknown token. ``model_file`` is read on the driver and
    defaults to ``DEFAULT_MODEL`` in the directory given by the TOKENIZER_DIR environment variable.

    Returns doc_id and ids. If ``decode`` is set, the same task also decodes the ids into a
    ``decoded`` column. Null or empty texts produce no ids. Merges with equal scores are applied
    from left to right.
    """
    schema = "doc_id bigint, ids array<int>" + (", decoded string" if decode else "")
    shared = _broadcast_model(docs.sparkSession, model_file)
    return map_tasks(texts(docs), partial(_encode, shared, decode), schema)


def decode_ids(encoded: DataFrame, model_file: str | None = None) -> DataFrame:
    """Decode ``encoded`` (doc_id, ids) into doc_id and text, without a shuffle.

    Control tokens are dropped, and each invalid UTF-8 byte becomes U+FFFD. A null or empty list
    decodes to an empty string. Null and out-of-range ids are treated as the unknown token.
    """
    rows = deduplicate_by_key(encoded.select("doc_id", "ids")).selectExpr(
        "bigint(doc_id) AS doc_id",
        "coalesce(CAST(ids AS array<bigint>), array()) AS ids",
    )
    shared = _broadcast_model(encoded.sparkSession, model_file)
    return map_tasks(
        rows, partial(_decode_batches, shared), "doc_id bigint, text string"
    )


class PieceCodec:
    """Batch encoder and decoder. Token ids are passed as a flat array with a count per text."""

    def __init__(self, model: PieceModel):
        self._model = model
        self._kinds = np.array(model.kinds)
        self._normal, self._own, byte_ids = (
            {model.pieces[i]: i for i in np.flatnonzero(self._kinds == kind).tolist()}
            for kind in (NORMAL, USER_DEFINED, BYTE)
        )
        self._unknown = model.kinds.index(UNKNOWN)
        self._fallback_ids = np.array(
            [byte_ids.get(f"<0x{byte:02X}>", self._unknown) for byte in range(256)]
        )
        self._memo = WordEncodingCache(self._encode_words, MAX_CACHE_BYTES)

    def encode(self, documents: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids, counts = self._memo.ids_of(self._cut(self._normalised(documents)))
        if self._unknown not in self._fallback_ids:
            return ids, counts
        offsets = counts_to_offsets(counts)
        is_unknown = ids == self._unknown
        keep_mask = ~(np.append(is_unknown, False) & np.append(False, is_unknown))
        keep_mask[offsets] = True
        return ids[keep_mask[:-1]], np.diff(counts_to_offsets(keep_mask)[offsets])

    def _normalised(self, documents: pa.Array) -> pa.Array:
        """Normalise texts. Space markers become spaces only after repeated spaces are collapsed."""
        model = self._model
        prefix = pc.if_else(
            pc.equal(documents, ""), "", " " if model.leading_space else ""
        )
        if model.character_map:
            documents = self._character_map.apply(documents)
        if model.squeeze_spaces:
            documents = pc.replace_substring_regex(
                pc.ascii_ltrim(documents, " "), "  +", " "
            )
        normalised = pc.replace_substring(documents, SPACE_MARK, " ")
        normalised = pc.binary_join_element_wise(prefix, normalised, "")
        return pc.ascii_rtrim(normalised, " ") if model.squeeze_spaces else normalised

    def decode(self, ids: np.ndarray, counts: np.ndarray) -> pa.Array:
        vocab_size = len(self._kinds)
        ids = np.where((ids >= 0) & (ids < vocab_size), ids, self._unknown)
        if self._model.leading_space or self._model.squeeze_spaces:
            starts = counts_to_offsets(counts)[:-1]
            content_indices = np.append(np.flatnonzero(self._opens_text[ids]), len(ids))
            first_content = content_indices[np.searchsorted(content_indices, starts)]
            ids[
                concat_ranges(starts, np.minimum(first_content + 1 - starts, counts))
            ] += vocab_size
        joined = pc.binary_join(
            to_list_array(self._spellings.take(ids), counts), pa.scalar(b"")
        )
        try:
            return joined.cast(pa.string())
        except pa.ArrowInvalid:
            escaped = (
                text.decode(errors="surrogateescape") for text in numbers(joined)
            )
            return pa.array(
                [text.translate(_INVALID_BYTE_REPLACEMENTS) for text in escaped],
                pa.string(),
            )

    @cached_property
    def _character_map(self) -> CharacterMap:
        protected = [piece.replace(" ", SPACE_MARK) for piece in self._own]
        return CharacterMap(self._model.character_map, protected)

    @cached_property
    def _opens_text(self) -> np.ndarray:
        """Mask of the token ids that count as content, after which decoding preserves spaces."""
        is_stripped = [
            self._model.squeeze_spaces and piece == " " for piece in self._model.pieces
        ]
        return (self._kinds != CONTROL) & ~np.array(is_stripped)

    @cached_property
    def _spellings(self) -> pa.Array:
        """Lookup table of each token's bytes, followed by the variants used at the start of a text."""
        token_bytes = [piece.encode() for piece in self._model.pieces]
        stripped_bytes = [value.removeprefix(b" ") for value in token_bytes]
        special = {
            i: bytes([min(byte, _STRAY_BYTE)])
            for byte, i in enumerate(self._fallback_ids)
        }
        special |= dict.fromkeys(
            np.flatnonzero(self._kinds == CONTROL), bytes([_CONTROL_BYTE])
        )
        special[self._unknown] = self._model.unknown_text.encode()
        for token_id, value in special.items():
            token_bytes[token_id] = stripped_bytes[token_id] = value
        return pa.array(token_bytes + stripped_bytes, pa.binary())

    @cached_property
    def _separable(self) -> np.ndarray:
        """Mask of byte pairs that are safe to split: character boundaries that no piece spans."""
        separable = np.ones((256, 256), bool)
        separable[:, 0x80:0xC0] = False
        codes = np.frombuffer(
            bytes([_CONTROL_BYTE]).join(map(str.encode, self._normal)), np.uint8
        )
        separable[codes[:-1], codes[1:]] = False
        return separable

    @cached_property
    def _backtracker(self) -> BacktrackingTokenizer:
        return BacktrackingTokenizer(
            {piece: self._model.scores[i] for piece, i in self._normal.items()}
        )

    @cached_property
    def _token_ids(self) -> np.ndarray:
        return np.array(
            [self._normal.get(token, -1) for token in self._backtracker.tokens]
        )

    @cached_property
    def _separator(self) -> str:
        """A character that occurs in no piece, so it is safe to use as a word separator."""
        tokens = set(self._backtracker.tokens)
        return next(
            character for character in map(chr, count(1)) if character not in tokens
        )

    def _cut(self, documents: pa.Array) -> Words:
        codes = from_binary_array(documents.view(pa.binary()), np.uint8)
        offsets = counts_to_offsets(numbers(pc.binary_length(documents)))
        is_boundary = np.ones(len(codes) + 1, bool)
        is_boundary[1:-1] = self._separable[codes[:-1], codes[1:]]
        is_boundary[offsets] = True
        for start, end in self._own_spans(codes, offsets) if self._own else ():
            is_boundary[start:end] = False
            is_boundary[start] = is_boundary[end] = True
        boundaries = np.flatnonzero(is_boundary)
        segments = to_binary_array(codes, np.diff(boundaries)).view(pa.string())
        return Words(segments, np.diff(np.searchsorted(boundaries, offsets)))

    def _own_spans(
        self, codes: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Yield the byte spans of user-defined pieces, which are never split or merged."""
        pattern = longest_match_pattern(self._own)
        for doc_span in pairwise(offsets.tolist()):
            yield from (
                match.span() for match in pattern.finditer(codes.data, *doc_span)
            )

    def _with_own_ids(self, words: pa.Array, encoded: pa.Array) -> pa.Array:
        """Replace the encoding of each word that is a user-defined piece with that piece's id."""
        user_defined = pa.array(
            [[token_id] for token_id in self._own.values()], encoded.type
        )
        matches = lookup_word_indices(words, list(self._own))
        indices = np.where(
            matches < 0, len(user_defined) + np.arange(len(words)), matches
        )
        return pa.concat_arrays([user_defined, encoded]).take(indices)

    def _encode_words(self, words: pa.Array) -> Iterator[pa.Array]:
        sizes = numbers(pc.utf8_length(words)) + 1
        for start, stop in slice_by_weight(sizes, _ENCODE_BATCH_SIZE):
            text = self._separator.join([*numbers(words[start:stop]), ""])
            tokens = self._backtracker.split(text)
            char_offsets = counts_to_offsets(self._backtracker.sizes[tokens])
            word_starts = np.searchsorted(
                char_offsets, counts_to_offsets(sizes[start:stop])
            )

            codes = np.frombuffer(text.encode(), np.uint8)
            byte_offsets = np.append(np.flatnonzero(codes & 0xC0 != 0x80), len(codes))[
                char_offsets
            ]
            ids = self._token_ids[tokens]
            counts = np.where(ids < 0, np.diff(byte_offsets), 1)
            counts[word_starts[1:] - 1] = 0
            fallback = self._fallback_ids[
                codes[concat_ranges(byte_offsets[:-1], counts)]
            ]
            ids = np.repeat(ids, counts)
            ids = np.where(ids < 0, fallback, ids).astype(np.uint32)
            encoded = to_list_array(
                ids, np.diff(counts_to_offsets(counts)[word_starts])
            )
            yield (
                self._with_own_ids(words[start:stop], encoded) if self._own else encoded
            )


def _broadcast_model(spark: SparkSession, model_file: str | None) -> Broadcast:
    content = Path(
        model_file or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    ).read_bytes()
    return spark.sparkContext.broadcast({"model": vars(read_piece_model(content))})


def _get_cached_codec(shared: Broadcast) -> PieceCodec:
    """Return the worker's codec, cached on the broadcast value to reuse encodings across tasks."""
    if "codec" not in shared.value:
        shared.value["codec"] = PieceCodec(PieceModel(**shared.value["model"]))
    return shared.value["codec"]


def _encode(shared: Broadcast, decode: bool, batches: Batches) -> Iterator[Columns]:
    codec = _get_cached_codec(shared)
    for chunk in split_batches(batches, size=_CHUNK_BYTES):
        ids, counts = codec.encode(chunk["text"])
        columns = {
            "doc_id": chunk["doc_id"],
            "ids": to_list_array(ids.view(np.int32), counts),
        }
        yield columns | {"decoded": codec.decode(ids, counts)} if decode else columns


def _decode_batches(shared: Broadcast, batches: Batches) -> Iterator[Columns]:
    codec = _get_cached_codec(shared)
    for batch in batches:
        counts = numbers(pc.list_value_length(batch["ids"]))
        for start, stop in slice_by_weight(counts, _DECODE_BATCH_SIZE):
            ids = numbers(batch["ids"][start:stop].flatten().fill_null(-1))
            decoded = codec.decode(ids, counts[start:stop])
            yield {"doc_id": batch["doc_id"][start:stop], "text": decoded}
