"""A Bloom filter of 64-bit hashes, built with Spark and probed with NumPy inside tasks."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tallyhouse.llm.batches import numbers

# A bitmap is capped at 2^27 bits (16 MiB), regardless of the number of keys.
_MAX_BITS = 27
_PROBE_SHIFTS = (37, 10)


def build_key_bitmap(keys: DataFrame, num_keys: int) -> np.ndarray:
    """Build a bitmap of 64-bit words sized for ``num_keys``, setting a bit per ``key`` and probe."""
    num_bits = 1 << min(num_keys.bit_length() + 7, _MAX_BITS)
    probes = ", ".join(
        f"shiftrightunsigned(key, {shift}) & {num_bits - 1}" for shift in _PROBE_SHIFTS
    )
    nonzero_words = (
        keys.selectExpr(f"explode(array({probes})) AS bit")
        .groupBy(expr("bit DIV 64 AS word"))
        .agg(expr("bit_or(shiftleft(1L, int(bit % 64))) AS bits"))
        .toArrow()
    )
    bitmap = np.zeros(num_bits // 64, np.int64)
    bitmap[numbers(nonzero_words["word"])] = numbers(nonzero_words["bits"])
    return bitmap


def probe_key_bitmap(bitmap: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Return the indices of all keys present in the bitmap, plus a few false positives."""

    def is_set(hashes: np.ndarray, shift: int) -> np.ndarray:
        bit_positions = hashes >> shift & 64 * len(bitmap) - 1
        return bitmap[bit_positions >> 6] >> (bit_positions & 63) & 1 == 1

    indices = np.flatnonzero(is_set(keys, _PROBE_SHIFTS[0]))
    return indices[is_set(keys[indices], _PROBE_SHIFTS[1])]
