"""Exact top-k inner-product search over a vector-approximation file (Weber et al., 1998)."""

from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    expr,
    length,
    lit,
    pmod,
    row_number,
    size,
    when,
    xxhash64,
)

from tallyhouse.llm.batches import (
    Batches,
    Columns,
    ddl_to_arrow_schema,
    map_groups,
    numbers,
)
from tallyhouse.llm.tables import deduplicate_by_key
from tallyhouse.operators.joins import lookup
from tallyhouse.session import shuffle_tasks
from tallyhouse.sources.folders import materialize

CELL_BITS = 6

# Target number of components per index block or query tile: 16,384 vectors of 64 dimensions.
BLOCK_COMPONENTS = 1 << 20

_BOUNDS_BATCH_SIZE = 1 << 21
_INT64_INFO = np.iinfo(np.int64)

_BLOCK_SCHEMA = (
    "block bigint, bits int, vec_ids array<bigint>, lows array<double>, highs array<double>, "
    "cells binary, component_type string, vectors binary"
)


def quantise_embeddings(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Return vec_id and ``vector``, quantising each embedding component x to floor(scale * x).

    The integer values are stored as doubles to avoid overflow. Null vectors, and vectors with a
    null or non-finite scaled component, are dropped.
    """
    scaled = f"transform(embedding, x -> double(x) * {scale})"
    floored = f"transform({scaled}, x -> IF(abs(x) < {2**53}, double(floor(x)), x))"
    return (
        deduplicate_by_key(embeddings.select("vec_id", "embedding"), "vec_id")
        .where(f"forall({scaled}, x -> abs(x) < double('inf'))")
        .selectExpr("bigint(vec_id) AS vec_id", f"{floored} AS vector")
    )


def build_approximation_index(
    vectors: DataFrame, bits: int = CELL_BITS, block_components: int = BLOCK_COMPONENTS
) -> DataFrame:
    """Build an index over integer ``vectors`` (vec_id, vector), with one row per block.

    Within a block, each dimension is split into ``2 ** bits`` equal-frequency cells (at most 256).
    The row stores the cell bounds, each vector's bit-packed cell indices and, in a separate column,
    the exact vectors. Blocks are hash-partitioned by id, so duplicate vectors do not cause skew.
    Only vectors of similar length share a block, so a very long one does not inflate the padding.
    """
    if not 1 <= bits <= 8:
        raise ValueError("A cell number must have 1 to 8 bits")
    blocked, _ = _assign_blocks(vectors, "block", block_components)
    return materialize(
        map_groups(blocked, "block", partial(_build_index_block, bits), _BLOCK_SCHEMA)
    )


def top_k(
    index: DataFrame,
    queries: DataFrame,
    k: int = 5,
    block_components: int = BLOCK_COMPONENTS,
) -> DataFrame:
    """Find the ``k`` highest inner products in the index for each of ``queries`` (vec_id, vector).

    The first pass bounds every score using only the cells, and takes the k-th highest lower bound
    across all blocks as the query's threshold. Blocks that cannot reach it are pruned. The second
    pass scores exact vectors in descending order of upper bound, stopping once no remaining
    candidate can enter the top k. The result is exact.

    Returns query_id, rank (1-based), vec_id and score. Self-matches are excluded, ties go to the
    smaller vec_id, and all candidates are returned if there are fewer than ``k``. Shorter vectors,
    including empty ones, are zero-padded. Intermediate products may be of any size, but the job
    fails if a returned score overflows int64.
    """
    candidates = materialize(
        _find_candidate_blocks(index, queries, k, block_components).join(
            queries, "vec_id"
        )
    )
    tile_counts = candidates.groupBy("block").agg(
        expr(f"sum(size(vector)) DIV {block_components} + 1 AS tiles")
    )
    tile_ids = expr("explode(sequence(0, tiles - 1))")
    hits = _map_block_query_pairs(
        index.join(tile_counts.select("block", tile_ids.alias("tile")), "block"),
        lookup(candidates, tile_counts, "block").selectExpr(
            *candidates.columns, "pmod(xxhash64(vec_id), tiles) AS tile"
        ),
        partial(_search_block, k),
        "query_id bigint, vec_id bigint, excess int, score bigint",
    )
    window = Window.partitionBy("query_id").orderBy(
        desc("excess"), desc("score"), "vec_id"
    )
    overflow_error = (
        "raise_error('A score of query ' || query_id || ' does not fit 64 bits')"
    )
    return (
        hits.withColumn("rank", row_number().over(window))
        .where(col("rank") <= k)
        .selectExpr(
            "query_id",
            "rank",
            "vec_id",
            f"IF(excess = 0, score, {overflow_error}) AS score",
        )
    )


def _find_candidate_blocks(
    index: DataFrame, queries: DataFrame, k: int, block_components: int
) -> DataFrame:
    """Return each query's vec_id, score threshold (``assured``) and blocks that could reach it."""
    queries, num_tiles = _assign_blocks(queries, "tile", block_components)
    num_blocks = index.selectExpr("coalesce(max(block) + 1, 0)").first()[0]

    def replicate(df: DataFrame, column: str, copies: int) -> DataFrame:
        return df.withColumn(
            column, expr(f"explode(sequence(0L, {max(copies, 1) - 1}L))")
        )

    bounds = materialize(
        _map_block_query_pairs(
            replicate(index.drop("vectors"), "tile", num_tiles),
            replicate(queries, "block", num_blocks),
            partial(_compute_block_bounds, k),
            "vec_id bigint, block bigint, most double, least array<double>",
        )
    )
    thresholds = (
        bounds.selectExpr("vec_id", "explode(least) AS assured")
        .withColumn(
            "rank",
            expr("row_number() OVER (PARTITION BY vec_id ORDER BY assured DESC)"),
        )
        .where(col("rank") == k)
    )
    return (
        bounds.join(thresholds, "vec_id", "left")
        .fillna({"assured": -np.inf})
        .where("most >= assured")
        .select("vec_id", "block", "assured")
    )


def _map_block_query_pairs(
    blocks: DataFrame,
    queries: DataFrame,
    func: Callable[[dict, pa.Table], Iterable[tuple]],
    schema: str,
) -> DataFrame:
    """Cogroup index blocks and queries by (block, tile) and apply ``func`` to each group."""
    arrow_schema = ddl_to_arrow_schema(schema)
    num_partitions = shuffle_tasks(blocks)

    def process_group(block: pa.Table, asked: pa.Table) -> pa.Table:
        if not (len(block) and len(asked)):
            return arrow_schema.empty_table()
        rows = func({name: block[name][0] for name in block.column_names}, asked)
        return pa.Table.from_struct_array(pa.array(list(rows), pa.struct(arrow_schema)))

    blocks, queries = (
        df.repartition(num_partitions, "block", "tile").groupBy("block", "tile")
        for df in (blocks, queries)
    )
    return blocks.cogroup(queries).applyInArrow(process_group, schema)


def _assign_blocks(
    vectors: DataFrame, column: str, block_components: int
) -> tuple[DataFrame, int]:
    """Return the vectors with their block id in ``column``, and the number of blocks.

    Vectors are bucketed by the bit length of their size, and each bucket gets its own blocks.
    """
    bit_length = length(F.bin(size("vector")))
    buckets = vectors.groupBy(bit_length).agg(
        count("*"), expr("greatest(max(size(vector)), 1)")
    )
    block, num_blocks = lit(0).cast("bigint"), 0
    for bucket, num_rows, width in sorted(buckets.collect()):
        bucket_blocks = min(num_rows, num_rows * width // block_components + 1)
        block_id = num_blocks + pmod(xxhash64("vec_id"), bucket_blocks)
        block = when(bit_length == bucket, block_id).otherwise(block)
        num_blocks = num_blocks + bucket_blocks
    return vectors.select(block.alias(column), "vec_id", "vector"), num_blocks


def _to_matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """Stack the vectors as matrix rows, truncated or zero-padded to ``width``."""
    vectors = pc.list_slice(vectors, 0, width)
    mask = np.arange(width) < numbers(pc.list_value_length(vectors))[:, None]
    matrix = np.zeros(mask.shape)
    matrix[mask] = numbers(pc.list_flatten(vectors))
    return matrix


def _build_index_block(bits: int, batches: Batches) -> Iterator[Columns]:
    table = pa.Table.from_batches(list(batches))
    vectors = _to_matrix(
        table["vector"], max(numbers(pc.list_value_length(table["vector"])).max(), 1)
    )
    sorted_values = np.sort(vectors, axis=0)
    offsets = np.arange(2**bits + 1) * len(vectors) // 2**bits
    lows = sorted_values[offsets[:-1]].T
    highs = sorted_values[np.maximum(offsets[1:], 1) - 1].T
    cells = np.column_stack([*map(np.searchsorted, highs, vectors.T)]).astype(np.uint8)
    packed = np.packbits(
        np.unpackbits(cells[..., None], axis=-1, count=bits, bitorder="little")
    )
    max_abs = int(np.abs(vectors).max())
    dtype = (
        np.min_scalar_type(-max_abs - 1)
        if max_abs <= _INT64_INFO.max
        else vectors.dtype
    )
    yield {
        "block": table["block"][:1].to_pylist(),
        "bits": [bits],
        "vec_ids": [numbers(table["vec_id"])],
        "lows": [lows.ravel()],
        "highs": [highs.ravel()],
        "cells": [packed.tobytes()],
        "component_type": [dtype.str],
        "vectors": [vectors.astype(dtype).tobytes()],
    }


def _compute_score_bounds(block: dict, asked: pa.Table) -> Iterator[tuple]:
    """Yield each query's id and vector, with lower and upper score bounds per indexed vector."""
    ids = numbers(block["vec_ids"].values)
    bits = block["bits"].as_py()
    width = len(block["lows"]) >> bits
    cells = np.unpackbits(np.frombuffer(block["cells"].as_buffer(), np.uint8))
    cells = cells[: len(ids) * width * bits].reshape(-1, width, bits)
    indices = (
        np.packbits(cells, axis=-1, bitorder="little")[..., 0]
        + np.arange(width) * 2**bits
    )
    lows, highs = (
        numbers(block[name].values)[indices].T / 2 for name in ("lows", "highs")
    )
    # Widen the radii slightly to allow for floating-point rounding error in the sums.
    centres = highs + lows
    radii = highs - lows + 2e-9 * (np.abs(highs) + np.abs(lows))

    batch_size = _BOUNDS_BATCH_SIZE // max(len(ids), width) + 1
    for batch in (
        asked.slice(start, batch_size) for start in range(0, len(asked), batch_size)
    ):
        queries = _to_matrix(batch["vector"], width)
        with np.errstate(over="ignore", invalid="ignore"):
            estimate, margin = queries @ centres, np.abs(queries) @ radii
            lower, upper = estimate - margin, estimate + margin
        non_finite = ~(np.isfinite(lower) & np.isfinite(upper))
        lower[non_finite], upper[non_finite] = -np.inf, np.inf
        is_self_match = numbers(batch["vec_id"])[:, None] == ids
        lower[is_self_match] = upper[is_self_match] = -np.inf
        yield from zip(batch["vec_id"].to_pylist(), queries, lower, upper)


def _compute_block_bounds(k: int, block: dict, asked: pa.Table) -> Iterator[tuple]:
    for query_id, _, lower, upper in _compute_score_bounds(block, asked):
        top_lower_bounds = np.partition(lower, -k)[-k:] if len(lower) > k else lower
        yield query_id, block["block"].as_py(), upper.max(), top_lower_bounds.tolist()


def _search_block(k: int, block: dict, asked: pa.Table) -> Iterator[tuple]:
    """Yield each query's top hits in one block. ``excess`` is the sign of any int64 overflow."""
    ids = numbers(block["vec_ids"].values)
    vectors = np.frombuffer(
        block["vectors"].as_buffer(), block["component_type"].as_py()
    )
    vectors = vectors.reshape(len(ids), -1)
    for (query_id, query, _, upper), threshold in zip(
        _compute_score_bounds(block, asked), asked["assured"]
    ):
        indices, scores = _rerank_candidates(
            query, threshold.as_py(), upper, vectors, ids, k
        )
        for vec_id, score in zip(ids[indices].tolist(), scores.tolist()):
            clamped = min(max(score, _INT64_INFO.min), _INT64_INFO.max)
            yield query_id, vec_id, (score > clamped) - (score < clamped), clamped


def _rerank_candidates(
    query: np.ndarray,
    threshold: float,
    upper: np.ndarray,
    vectors: np.ndarray,
    ids: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top ``k`` indices and scores of rows whose upper bound reaches ``threshold``."""
    pending = np.flatnonzero((upper >= threshold) & (upper > -np.inf))
    pending = pending[np.argsort(-upper[pending])]

    indices = pending[:0]
    scores = np.empty(0, np.int64)
    batch_size = 4 * k
    while len(pending) and (
        len(indices) < k or float(upper[pending[0]]) >= int(scores[-1])
    ):
        batch = pending[:batch_size]
        pending = pending[batch_size:]
        batch_size = 2 * batch_size
        indices = np.append(indices, batch)
        scores = np.append(scores, _exact_inner_products(vectors[batch], query))
        best = np.lexsort((ids[indices], -scores))[:k]
        indices, scores = indices[best], scores[best]
    return indices, scores


def _exact_inner_products(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Compute exact inner products in int64, or with Python integers if int64 could overflow."""
    abs_bounds = [int(np.abs(operand).max()) + 1 for operand in (vectors, query)]
    if abs_bounds[0] * abs_bounds[1] * len(query) <= _INT64_INFO.max:
        return vectors.astype(np.int64) @ query.astype(np.int64)
    to_python_ints = np.frompyfunc(int, 1, 1)
    return to_python_ints(vectors) @ to_python_ints(query)
