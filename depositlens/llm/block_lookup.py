"""Batched lookup of many keys per row against a table that is too large to broadcast.

A plain join would shuffle one row per key occurrence, both to join and to regroup, and a common
word would skew one partition. Instead, rows are grouped into blocks of bounded size, and each block
requests its distinct keys. A hot key then produces at most one row per block, and the input rows
are shuffled only once, without being exploded.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame

from depositlens.llm.staging import stage
from depositlens.llm.workers import BATCH_BYTES, Columns, map_partitions
from depositlens.operators.joins import skew_safe_join
from depositlens.sources.schemas import to_ddl

_BLOCK_COLUMN = "_block"
_BLOCK_BITS = 32


def map_with_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    extract_keys: Callable[[pa.RecordBatch], Columns],
    map_func: Callable[[pa.RecordBatch, pa.Table], Columns],
    schema: str,
    block_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Like `map_batches`, but also pass `map_func` the `lookup_df` rows that match each block.

    `extract_keys` returns the `keys` columns for a batch, in any order and with duplicates allowed.
    Null keys never match. A block holds at most twice `block_bytes`, unless a single row is larger.
    """

    def emit_lookup_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for block_id, block in _split_batches_by_block(batches):
            distinct_keys = _drop_duplicates(pa.table(extract_keys(block)).select(keys))
            columns = {key: distinct_keys[key].combine_chunks() for key in keys}
            yield columns | {_BLOCK_COLUMN: np.full(len(distinct_keys), block_id)}

    def process_block(block: pa.Table, matches: pa.Table) -> pa.Table:
        # A block split across two tasks may have requested the same key twice.
        distinct_matches = _drop_duplicates(matches.drop_columns(_BLOCK_COLUMN))
        return pa.table(
            map_func(pa.concat_batches(block.to_batches()), distinct_matches)
        )

    blocks_df = _assign_blocks(df, block_bytes)
    keys_df = map_partitions(
        blocks_df, emit_lookup_keys, _schema_with_block_id(lookup_df.select(*keys))
    )
    matches_df = skew_safe_join(keys_df, lookup_df, keys, "inner")
    return (
        blocks_df.groupBy(_BLOCK_COLUMN)
        .cogroup(matches_df.groupBy(_BLOCK_COLUMN))
        .applyInArrow(process_block, schema)
    )


def _assign_blocks(df: DataFrame, block_bytes: int) -> DataFrame:
    """Assign block IDs and materialize the result, since a task retry could change boundaries."""

    def add_block_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        base_id = TaskContext.get().partitionId() << _BLOCK_BITS
        bytes_seen = 0
        for batch in batches:
            block_ids = np.full(len(batch), base_id + bytes_seen // block_bytes)
            yield dict(zip(batch.column_names, batch.columns)) | {
                _BLOCK_COLUMN: block_ids
            }
            bytes_seen += batch.nbytes

    return stage(
        map_partitions(df, add_block_ids, _schema_with_block_id(df), block_bytes),
        "blocks",
    )


def _split_batches_by_block(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Yield `(block_id, batch)` for each consecutive run of rows with the same block ID."""
    sub_batches = (
        batch.filter(pc.equal(batch[_BLOCK_COLUMN], block_id))
        for batch in batches
        for block_id in batch[_BLOCK_COLUMN].unique()
    )
    for block_id, group in groupby(
        sub_batches, lambda batch: batch[_BLOCK_COLUMN][0].as_py()
    ):
        yield block_id, pa.concat_batches(list(group))


def _schema_with_block_id(df: DataFrame) -> str:
    return to_ddl({**dict(df.dtypes), _BLOCK_COLUMN: "long"})


def _drop_duplicates(table: pa.Table) -> pa.Table:
    return table.group_by(table.column_names, use_threads=False).aggregate([])
