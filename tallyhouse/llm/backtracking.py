"""A backtracking tokenizer that reproduces greedy BPE without running merges over the text.

A token sequence is the BPE encoding of its text if and only if every adjacent pair is the encoding
of its own text. Each prefix therefore has only one sequence of compatible tokens, and a position
from which that sequence could not be extended never needs to be retried.
"""

from collections.abc import Mapping
from itertools import chain, pairwise
from math import inf

import ahocorasick
import numpy as np

# The token id for out-of-vocabulary characters. Merges never cross it.
UNKNOWN_TOKEN_ID = 0

# The pair compatibility cache is cleared at this many entries, which take about 70 MB.
MAX_REMEMBERED_PAIRS = 1 << 20


def apply_bpe_merges(text: str, scores: Mapping[str, float]) -> list[str]:
    """Repeatedly merge the highest-scoring adjacent pair, taking the leftmost on ties."""
    pieces = list(text)
    while True:
        pair_scores = [
            scores.get(left + right, -inf) for left, right in pairwise(pieces)
        ]
        if (best_score := max(pair_scores, default=-inf)) == -inf:
            return pieces
        index = pair_scores.index(best_score)
        pieces[index : index + 2] = [pieces[index] + pieces[index + 1]]


class BacktrackingTokenizer:
    """A BPE tokenizer over the pieces in ``scores`` and their characters. Ids index ``tokens``."""

    def __init__(self, scores: Mapping[str, float]):
        self.tokens = sorted(
            {"", *scores, *"".join(scores)}, key=lambda text: (len(text), text)
        )
        self.sizes = np.array([max(len(token), 1) for token in self.tokens])
        self._scores = scores
        self._verdicts: dict[int, bool] = {}

        token_to_id = {token: token_id for token_id, token in enumerate(self.tokens)}
        self._shorter = [
            max(
                token_to_id.get(token[:size], UNKNOWN_TOKEN_ID)
                for size in range(max(len(token), 1))
            )
            for token in self.tokens
        ]
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for token in self.tokens[1:]:
            self._automaton.add_word(token, token_to_id[token])
        self._automaton.make_automaton()

    def split(self, text: str) -> np.ndarray:
        """Return the ids of the tokens that ``apply_bpe_merges`` would produce, in linear time."""
        longest_match = self._longest_matches(text)
        sizes = self.sizes.tolist()
        longest_prefix = self._shorter
        pair_cache = self._verdicts
        vocab_size = len(sizes)
        length = len(text)
        failed_bitmap = bytearray(length // 8 + 1)

        token_ids = [UNKNOWN_TOKEN_ID]
        pos = 0
        token_id = longest_match[0]
        while pos < length:
            end = pos + sizes[token_id]
            pair_key = token_ids[-1] * vocab_size + token_id
            is_valid = not failed_bitmap[end >> 3] >> (end & 7) & 1 and pair_cache.get(
                pair_key
            )
            if is_valid or is_valid is None and self._judge(pair_key):
                token_ids.append(token_id)
                pos, token_id = end, longest_match[end]
            elif longest_prefix[token_id] != UNKNOWN_TOKEN_ID:
                token_id = longest_prefix[token_id]
            else:
                failed_bitmap[pos >> 3] |= 1 << (pos & 7)
                token_id = token_ids.pop()
                pos -= sizes[token_id]
        return np.array(token_ids[1:], np.int64)

    def _longest_matches(self, text: str) -> list[int]:
        """Find the longest token starting at each position. Longer tokens have higher ids."""
        matches = np.fromiter(chain.from_iterable(self._automaton.iter(text)), np.int64)
        end_positions, token_ids = matches.reshape(-1, 2).T
        longest_match = np.full(len(text) + 1, UNKNOWN_TOKEN_ID)
        np.maximum.at(
            longest_match, end_positions + 1 - self.sizes[token_ids], token_ids
        )
        return longest_match.tolist()

    def _judge(self, pair_key: int) -> bool:
        """Check and cache whether the concatenation of two tokens encodes to the same pair."""
        if len(self._verdicts) >= MAX_REMEMBERED_PAIRS:
            self._verdicts.clear()
        pieces = [
            self.tokens[token_id]
            for token_id in divmod(pair_key, len(self.tokens))
            if token_id != UNKNOWN_TOKEN_ID
        ]
        self._verdicts[pair_key] = is_valid = (
            apply_bpe_merges("".join(pieces), self._scores) == pieces
        )
        return is_valid
