"""Run vectorised functions over a DataFrame in Arrow batches of bounded size."""

import ctypes
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import suppress
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Batches = Iterator[pa.RecordBatch]
Columns = Mapping[str, object]

CHUNK_BYTES = 2 << 20

# Spark's default lets a text batch reach 64 MiB, and the JVM and Python each hold several copies.
BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 12 << 20


def ddl_to_arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))


def map_tasks(
    df: DataFrame, func: Callable[[Batches], Iterable[Columns]], schema: str
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields columns by name, as arrays or lists."""
    return df.mapInArrow(_build_arrow_task(df, func, schema), schema)


def map_chunks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    column: str = "text",
) -> DataFrame:
    """Apply ``func`` to chunks of rows holding about ``CHUNK_BYTES`` of ``column`` each."""
    return map_tasks(
        df, lambda batches: map(func, split_batches(batches, column)), schema
    )


def map_groups(
    df: DataFrame,
    key: str | list[str],
    func: Callable[[Batches], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Stream each ``key`` group through ``func``, so the whole group need not fit in memory."""
    return df.groupBy(key).applyInArrow(_build_arrow_task(df, func, schema), schema)


def _build_arrow_task(
    df: DataFrame, func: Callable[[Batches], Iterable[Columns]], schema: str
) -> Callable[[Batches], Batches]:
    """Wrap ``func`` for Spark, and cap the session's Arrow batch size unless already configured."""
    conf = df.sparkSession.conf
    arrow_schema = ddl_to_arrow_schema(schema)
    if conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        conf.set(BATCH_BYTES_CONFIG_KEY, str(BATCH_BYTES))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield pa.RecordBatch.from_pydict(columns, arrow_schema)
        _release_memory()

    return process_batches


def _release_memory() -> None:
    """Return freed memory to the OS, as reused workers would otherwise retain each task's peak."""
    pa.default_memory_pool().release_unused()
    with suppress(OSError):
        ctypes.CDLL("libc.so.6").malloc_trim(0)


def split_batches(
    batches: Batches, column: str = "text", size: int = CHUNK_BYTES
) -> Batches:
    """Split batches so that each holds at most ``size`` bytes of ``column`` plus one value."""
    for batch in batches:
        for start, stop in slice_by_weight(
            numbers(pc.binary_length(batch[column])), size
        ):
            yield batch.slice(start, stop - start)


def buffer_arrays(arrays: Iterable[np.ndarray], size: int) -> Iterator[np.ndarray]:
    """Concatenate arrays into chunks of at least ``size`` values. The last may be smaller."""
    buffer, total = [], 0
    for array in arrays:
        buffer.append(array)
        total += len(array)
        if total >= size:
            yield np.concatenate(buffer)
            buffer, total = [], 0
    if total:
        yield np.concatenate(buffer)


def slice_by_weight(weights: np.ndarray, size: int) -> Iterator[tuple[int, int]]:
    """Return consecutive (start, stop) ranges, each weighing at most ``size`` plus its last item."""
    slice_ids = (np.cumsum(weights) - weights) // size
    return pairwise(
        [*np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist(), len(weights)]
    )


def numbers(values: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return values.to_numpy(zero_copy_only=False)


def factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values in order of appearance, and each value's index into them."""
    encoded = pa.array(values).dictionary_encode()
    return numbers(encoded.dictionary), numbers(encoded.indices).astype(np.int64)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert slice lengths to start offsets, followed by the end offset of the last slice."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the ranges of ``counts[i]`` integers starting at each ``starts[i]``."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def to_list_array(values: np.ndarray | pa.Array, counts: np.ndarray) -> pa.ListArray:
    """Split ``values`` into lists of the given lengths."""
    return pa.ListArray.from_arrays(
        counts_to_offsets(counts).astype(np.int32), pa.array(values)
    )


def to_binary_array(values: np.ndarray, counts: np.ndarray) -> pa.BinaryArray:
    """Split ``values`` into slices of the given lengths, each encoded as raw bytes."""
    offsets = (counts_to_offsets(counts) * values.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(values.tobytes())]
    return pa.Array.from_buffers(pa.binary(), len(counts), buffers)


def from_binary_array(column: pa.Array, dtype: np.dtype | str) -> np.ndarray:
    """Decode a column produced by ``to_binary_array`` into one flat array."""
    return np.frombuffer(b"".join(numbers(column)), dtype)
