"""Normalise texts into templates by replacing numbers, names and units with typed slots."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyhouse.llm.batches import concat_ranges
from tallyhouse.llm.words import (
    Words,
    matches_regex,
    lookup_word_indices,
    split_tokens,
    word_hashes,
)

FIXED, NUMBER, NAME, UNIT = range(4)
_PLACEHOLDERS = ["", "<number>", "<name>", "<unit>"]

# Numbers written as words.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion dozen half
""".split()

# Units of currency, length, mass, volume, time, etc. They become slots only next to a number.
# Slashes separate aliases of the same unit.
_UNITS = """
    $/dollar/dollars/usd €/euro/euros/eur £/gbp ¥/yen cent/cents pound/pounds rupee/rupees
    mm cm/centimeter/centimeters/centimetre/centimetres m/meter/meters/metre/metres
    km/kilometer/kilometers/kilometre/kilometres inch/inches ft/foot/feet yard/yards mile/miles
    mg g/gram/grams kg/kilogram/kilograms ton/tons tonne/tonnes oz/ounce/ounces lb/lbs
    ml l/liter/liters/litre/litres gallon/gallons cup/cups pint/pints
    second/seconds min/minute/minutes h/hour/hours day/days week/weeks month/months year/years
    %/percent °/degree/degrees mph kph watt/watts volt/volts calorie/calories
""".split()
UNIT_NUMBERS = {
    alias: index for index, unit in enumerate(_UNITS) for alias in unit.split("/")
}
UNIT_WORDS = list(UNIT_NUMBERS)

# Common sentence-initial words, which are not treated as names even when capitalised.
SENTENCE_OPENERS = """
    a after all an and are as assume at before but by calculate can choose compute consider
    determine did do does during each every explain find for from given he her his how i if in is
    it its later let my next no now of on our she since so solve some suppose that the their then
    there these they this those to today was we what when where which while who why with write
    yesterday you your
""".split()

# Maps arithmetic operators to their canonical form. They count as words only between operands.
OPERATORS = dict(zip("+-−–*×·/÷^=<>≤≥", "+---***//^=<>≤≥", strict=True))

_LINE_BREAK = "\x1e"


class Templates(NamedTuple):
    """Flattened template tokens for a batch of texts; ``offsets`` marks where each text starts.

    Each token is a word or a slot. ``values`` holds its lowercase hash, ``kinds`` its type,
    ``symbols`` the hash of its template form, and ``places`` its first word's position in the text.
    """

    offsets: np.ndarray
    values: np.ndarray
    kinds: np.ndarray
    symbols: np.ndarray
    places: np.ndarray

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offset and text index of every ``width``-token window within a text."""
        counts = np.maximum(np.diff(self.offsets) - width + 1, 0)
        return concat_ranges(self.offsets[:-1], counts), np.repeat(
            np.arange(len(counts)), counts
        )

    def having(self, mask: np.ndarray) -> np.ndarray:
        """Return whether each text has any token selected by ``mask``."""
        return np.diff(np.searchsorted(np.flatnonzero(mask), self.offsets)) > 0

    def joined(self, is_continuation: np.ndarray) -> "Templates":
        """Return a copy with each ``is_continuation`` token merged into the preceding token."""
        starts = np.flatnonzero(~is_continuation)
        columns = (column[starts] for column in (self.kinds, self.symbols, self.places))
        values = np.add.reduceat(self.values, starts)
        return Templates(np.searchsorted(starts, self.offsets), values, *columns)


def canonicalise(texts: pa.Array) -> tuple[Templates, Templates]:
    """Strip punctuation, lowercase and detect slots. Unclassified capitalised words become names.

    Operators between numbers, brackets or single letters are kept as fixed words.

    Returns two variants: one with a token per word, and one that merges a multi-word name or number
    such as "Mary Ann" or "twenty-five" into a single slot. Punctuation and line breaks end a slot.
    """
    tokens = split_tokens(pc.replace_substring(texts, "\n", _LINE_BREAK))
    vocab, ids = tokens.vocabulary()
    lowercase = pc.utf8_lower(vocab)
    is_unit = lookup_word_indices(lowercase, UNIT_WORDS) >= 0
    is_number = matches_regex(vocab, r"^\pN") | (
        lookup_word_indices(lowercase, NUMBER_WORDS) >= 0
    )
    is_name = matches_regex(vocab, r"^\p{Lu}\p{Ll}") & (
        lookup_word_indices(lowercase, SENTENCE_OPENERS) < 0
    )

    is_word = _word_token_mask(tokens, vocab, ids)
    is_word_or_hyphen = is_word | matches_regex(vocab, "^-$")[ids]
    can_merge = np.roll(is_word_or_hyphen, 1)[is_word]
    words, ids = tokens.where(is_word), ids[is_word]
    kinds = np.select([is_number, is_name], [NUMBER, NAME], FIXED).astype(np.int8)[ids]

    same_text = np.diff(words.owners()) == 0
    next_to_number = np.zeros(len(ids), bool)
    next_to_number[1:] |= same_text & (kinds[:-1] == NUMBER)
    is_currency = matches_regex(vocab, r"^\p{Sc}")[ids[:-1]]
    next_to_number[:-1] |= same_text & is_currency & (kinds[1:] == NUMBER)
    kinds[is_unit[ids] & next_to_number] = UNIT

    is_continuation = (
        can_merge
        & (kinds != FIXED)
        & (kinds != UNIT)
        & matches_regex(vocab, r"^\pL")[ids]
    )
    positions = concat_ranges(np.zeros_like(words.counts), words.counts)
    is_continuation &= (positions > 0) & (kinds == np.roll(kinds, 1))

    operators = pa.array(list(OPERATORS.values())).take(
        pc.index_in(vocab, pa.array(list(OPERATORS)))
    )
    values = word_hashes(pc.coalesce(operators, lowercase))[ids]
    placeholders = word_hashes(pa.array(_PLACEHOLDERS))
    symbols = np.where(kinds == FIXED, values, placeholders[kinds])
    word_templates = Templates(words.offsets, values, kinds, symbols, positions)
    return word_templates, word_templates.joined(is_continuation)


def templates_with_punctuation(texts: pa.Array) -> Templates:
    """Build templates without slots, keeping all words and punctuation and normalising only case.

    A punctuation token takes the position of the next word, or of the last word if none follows.
    """
    tokens = split_tokens(pc.replace_substring(texts, "\n", _LINE_BREAK))
    vocab, ids = tokens.vocabulary()
    is_word = _word_token_mask(tokens, vocab, ids)
    doc_idx = tokens.owners()
    words_before = np.cumsum(is_word) - is_word
    last_pos = np.maximum(tokens.totals(is_word) - 1, 0)
    positions = np.minimum(
        words_before - words_before[tokens.offsets[doc_idx]], last_pos[doc_idx]
    )

    keep_mask = (lookup_word_indices(vocab, [_LINE_BREAK]) < 0)[ids]
    values = word_hashes(pc.utf8_lower(vocab))[ids[keep_mask]]
    kinds = np.full(len(values), FIXED, np.int8)
    return Templates(
        tokens.where(keep_mask).offsets, values, kinds, values, positions[keep_mask]
    )


def _word_token_mask(tokens: Words, vocab: pa.Array, ids: np.ndarray) -> np.ndarray:
    """Return a mask of words, numbers, unit symbols and operators between two operands."""
    is_word = (
        matches_regex(vocab, r"^[\pL\pN]")
        | (lookup_word_indices(vocab, UNIT_WORDS) >= 0)
    )[ids]
    op_idx = np.flatnonzero((lookup_word_indices(vocab, list(OPERATORS)) >= 0)[ids])
    op_idx = op_idx[
        ~np.isin(op_idx, tokens.offsets) & ~np.isin(op_idx + 1, tokens.offsets)
    ]
    has_lhs = matches_regex(vocab.take(ids[op_idx - 1]), r"^(\pN|[\pL\p{Sc})%]$)")
    has_rhs = matches_regex(vocab.take(ids[op_idx + 1]), r"^(\pN|[\pL\p{Sc}(−-]$)")
    is_word[op_idx[has_lhs & has_rhs]] = True
    return is_word
