"""Helpers for running Python functions over size-bounded Arrow batches on the executors."""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Callable, Iterable, Iterator, Mapping
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from depositlens.sources.shipping import ship_package

Columns = Mapping[str, Any]

BATCH_BYTES = 4 << 20

# Spark only closes a batch after it exceeds this limit, so set it slightly below BATCH_BYTES.
_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_ARROW_BATCH_BYTES = BATCH_BYTES * 15 // 16


def prepare_workers(spark: SparkSession) -> None:
    """Ship the package to the executors and set a small Arrow batch size if none is configured.

    Each batch is held several times in off-heap memory, which is costly at Spark's default size.
    Sessions built by this library already set a size, so only external sessions are modified.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, _ARROW_BATCH_BYTES)
    ship_package(spark)


def release_memory() -> None:
    """Release unused memory to the operating system.

    Arrow and NumPy use separate allocators, and each retains its peak allocation. Python workers
    are reused across tasks, so they would otherwise hold memory that the JVM needs.
    """
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
        libc.malloc_trim(0)


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Apply `func` to each partition's Arrow batches and return a DataFrame with `schema`.

    `func` yields one mapping of column name to values per output batch. Its input batches never
    exceed `batch_bytes`, unless a single row is larger.
    """
    prepare_workers(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            chunk
            for batch in batches
            for chunk in _split_oversized_batch(batch, batch_bytes)
        )
        for columns in func(chunks):
            yield pa.RecordBatch.from_pydict(columns, arrow_schema)
        release_memory()

    return df.mapInArrow(run, schema)


def map_batches(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Like `map_partitions`, but apply `func` to each batch independently."""
    return map_partitions(df, lambda batches: map(func, batches), schema, batch_bytes)


def map_column(
    spark: SparkSession, func: Callable[..., Columns], schema: str
) -> Callable[..., Column]:
    """Like `map_batches`, but build a struct-returning UDF so that other columns can be kept."""
    prepare_workers(spark)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def run(*columns: pa.Array) -> pa.Array:
        batch = pa.record_batch(list(columns), [str(i) for i in range(len(columns))])
        results = (
            func(*chunk.columns) for chunk in _split_oversized_batch(batch, BATCH_BYTES)
        )
        batches = [
            pa.RecordBatch.from_pydict(result, arrow_schema) for result in results
        ]
        release_memory()
        return (
            pa.Table.from_batches(batches, arrow_schema)
            .to_struct_array()
            .combine_chunks()
        )

    # Nondeterministic, or Spark would duplicate the UDF in a later filter, with an extra worker.
    return arrow_udf(run, schema).asNondeterministic()


def _split_oversized_batch(
    batch: pa.RecordBatch, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    if batch.num_rows > 1 and batch.nbytes > max_bytes:
        yield from _split_oversized_batch(
            batch.slice(0, batch.num_rows // 2), max_bytes
        )
        yield from _split_oversized_batch(batch.slice(batch.num_rows // 2), max_bytes)
    elif batch.num_rows:
        yield batch


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    offsets = np.zeros(len(lengths) + 1, np.int32)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def from_list_array(array: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and offsets of a numeric list array. Inverse of `to_list_array`."""
    lengths = array.value_lengths().fill_null(0).to_numpy()
    return array.flatten().to_numpy(zero_copy_only=False), lengths_to_offsets(lengths)


def from_binary_array(array: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of a string or binary array, which must not contain nulls."""
    if not len(array):
        return np.empty(0, np.uint8), np.zeros(1, np.int32)
    array = array.cast(pa.binary())
    _, offsets_buffer, data = array.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int32, len(array) + 1, 4 * array.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build an Arrow binary array from bytes and offsets."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)
