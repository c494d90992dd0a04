"""Normalise batches of text with a SentencePiece character map, such as its NFKC variant."""

import re
from collections.abc import Iterable

import numpy as np
import pyarrow as pa

from tallyhouse.llm.batches import numbers

# This byte never occurs in valid UTF-8, so no match can span two texts.
_TEXT_END = b"\xff"

# Bit masks for a double-array trie unit: its label, the flag marking the end of a rule, and (in
# the leaf unit that the rule points to) the offset of the replacement string.
_LABEL = 0x800000FF
_ENDS_RULE = 0x100
_VALUE = 0x7FFFFFFF

_WALKED_AT_ONCE = 1 << 19


def longest_match_pattern(pieces: Iterable[str]) -> re.Pattern[bytes]:
    """Compile a regex for the longest piece at a position. With no pieces, it never matches."""
    alternatives = sorted((piece.encode() for piece in pieces), key=len, reverse=True)
    return re.compile(b"|".join(map(re.escape, alternatives)) or b"(?!)")


def parse_character_map(compiled: bytes) -> tuple[bytes, bytes]:
    """Split a compiled map into its length-prefixed trie and its null-terminated replacements."""
    end = 4 + int.from_bytes(compiled[:4], "little")
    return compiled[4:end], compiled[end:]


class CharacterMap:
    """Applies normalisation rules using leftmost-longest matching.

    ``protected`` pieces are copied unchanged and override any rule starting at the same position.
    """

    def __init__(self, compiled: bytes, protected: list[str]):
        trie, self._replacements = parse_character_map(compiled)
        self._units = np.frombuffer(trie, "<u4").astype(np.int64)
        self._offsets = self._units >> 10 << ((self._units & 0x200) >> 6)
        self._protected = protected and re.compile(
            b"(?=(%s))" % longest_match_pattern(protected).pattern
        )

    def apply(self, texts: pa.Array) -> pa.Array:
        joined = _TEXT_END.join([*numbers(texts.view(pa.binary())), b""])
        normalised, cursor = bytearray(), 0
        protected = self._protected.finditer(joined) if self._protected else ()
        protected = np.fromiter((match.span(1) for match in protected), (np.int64, 2))
        for chunk_start in range(0, len(joined), _WALKED_AT_ONCE):
            bounds = chunk_start, min(chunk_start + _WALKED_AT_ONCE, len(joined))
            rules = self._longest_rules(
                np.frombuffer(joined, np.uint8), np.arange(*bounds)
            )
            for start, end in protected[
                slice(*np.searchsorted(protected[:, 0], bounds))
            ].tolist():
                rules[start] = end, joined[start:end]
            for start, (end, replacement) in sorted(rules.items()):
                if start >= cursor:
                    normalised += joined[cursor:start] + replacement
                    cursor = end
        return pa.array(
            bytes(normalised + joined[cursor:]).split(_TEXT_END)[:-1], pa.string()
        )

    def _longest_rules(
        self, codes: np.ndarray, starts: np.ndarray
    ) -> dict[int, tuple[int, bytes]]:
        """Return the longest match per start as (end, replacement), via a vectorised trie walk."""
        rules = {}
        ends = starts
        nodes = np.full(len(starts), self._offsets[0])
        while len(starts):
            nodes = nodes ^ codes[ends]
            has_edge = self._units[nodes] & _LABEL == codes[ends]
            starts = starts[has_edge]
            ends = ends[has_edge] + 1
            nodes = nodes[has_edge]
            is_match = self._units[nodes] & _ENDS_RULE != 0
            nodes ^= self._offsets[nodes]
            matches = (
                starts[is_match],
                ends[is_match],
                self._units[nodes[is_match]] & _VALUE,
            )
            for start, end, offset in np.column_stack(matches).tolist():
                rules[start] = (
                    end,
                    self._replacements[offset : self._replacements.index(0, offset)],
                )
        return rules
