"""A blocked Bloom filter that is built and probed with native Spark functions."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr, struct

from tallyhouse.sources.folders import materialize

# A block is one cache line of eight 64-bit words, and a key sets one bit in each of them.
WORDS_PER_BLOCK = 8

# 16 bits per key give a false positive rate of about 0.1%.
KEYS_PER_BLOCK = 32

# The filter is broadcast, so it is capped at 32 MiB of bits, or 16 million keys. Beyond that
# the false positive rate rises, which costs time but never changes a result.
MAX_BLOCKS = 1 << 19


class BlockedBloomFilter:
    """A Bloom filter over the only column of ``keys``, sized for about ``size`` values."""

    def __init__(self, keys: DataFrame, size: int, max_blocks: int = MAX_BLOCKS):
        self._type = keys.schema[0].dataType
        self._size = min(size // KEYS_PER_BLOCK + 1, max_blocks)
        words = [
            expr(f"bit_or(shiftleft(1L, {_bit_position_sql(word)})) AS word_{word}")
            for word in range(WORDS_PER_BLOCK)
        ]
        self._blocks = materialize(
            self._locate(keys.toDF("key")).groupBy("block").agg(*words)
        )

    def split(self, df: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` on ``key`` into possible matches and definite misses, without a shuffle."""
        packed = df.select(
            col(key).cast(self._type).alias("key"), struct("*").alias("row")
        )
        probed = self._locate(packed).join(broadcast(self._blocks), "block", "left")
        bit_checks = [
            f"getbit(word_{word}, {_bit_position_sql(word)}) <=> 1"
            for word in range(WORDS_PER_BLOCK)
        ]
        may_match = expr(" AND ".join(bit_checks))
        return probed.where(may_match).select("row.*"), probed.where(~may_match).select(
            "row.*"
        )

    def _locate(self, keys: DataFrame) -> DataFrame:
        return keys.selectExpr(
            "*",
            f"pmod(xxhash64(key), {self._size}) AS block",
            "xxhash64(xxhash64(key)) AS bits",
        )


def _bit_position_sql(word: int) -> str:
    return f"int(shiftrightunsigned(bits, {6 * word}) & 63)"


def drop_documents(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Drop ``docs`` whose id is in ``excluded``. Only Bloom filter hits are ever shuffled."""
    ids = materialize(excluded.select("doc_id"))
    candidates, unmatched = BlockedBloomFilter(ids, ids.count()).split(docs, "doc_id")
    return unmatched.union(
        candidates.join(ids, candidates["doc_id"] == ids["doc_id"], "left_anti")
    )
