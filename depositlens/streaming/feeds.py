"""Helpers for running streaming queries that write to stored tables."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, struct

from depositlens.operators.joins import skew_safe_join
from depositlens.operators.rows import append, collect_distinct_values
from depositlens.sources.folders import glob_paths
from depositlens.sources.store import StoredTable
from depositlens.sources.tables import BankTables, open_table_streams

_COMMITS_PER_SIZE = 7


@dataclass(frozen=True)
class StreamOptions:
    """Batch size and trigger settings for a streaming query.

    Without `poll_seconds`, the job processes the available files and returns. With it, the job
    polls for new files at that interval until it is stopped.
    """

    max_batch_bytes: int = 256 * 2**30
    poll_seconds: int | None = None


AVAILABLE_NOW = StreamOptions()


def open_feeds(spark: SparkSession, data_dir: str, pace: StreamOptions) -> BankTables:
    """Open the tables in a data directory as streaming DataFrames."""
    return open_table_streams(spark, data_dir, pace.max_batch_bytes)


def run_foreach_batch(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    output: StoredTable,
    pace: StreamOptions,
    output_mode: str = "append",
) -> None:
    """Call `process_batch` with each micro-batch and its ID, checkpointing under `output`."""
    checkpoint_path = f"{output.path}/_progress"
    if output.last_commit() and not glob_paths(output.spark, checkpoint_path):
        # Without the checkpoint, batch IDs would restart at 0 and be skipped as replays.
        raise RuntimeError(
            f"{checkpoint_path} is missing, so the stream cannot resume in this store"
        )
    writer = stream_df.writeStream.outputMode(output_mode).foreachBatch(process_batch)
    if pace.poll_seconds is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=f"{pace.poll_seconds} seconds")
    query = writer.option("checkpointLocation", checkpoint_path).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def read_matching_rows(
    table: StoredTable, incoming_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the stored rows whose `keys` match a row of `incoming_df`, compared null-safely.

    Only the partitions present in `incoming_df` are read. Partition pruning evaluates
    `incoming_df` a second time, so it should be materialized.
    """

    def prune_and_semi_join(stored_df: DataFrame) -> DataFrame:
        for name in table.partition_by:
            values = collect_distinct_values(incoming_df, name)
            partition_filter = col(name).isin(values - {None})
            stored_df = stored_df.where(
                partition_filter | isnull(name) if None in values else partition_filter
            )
        return skew_safe_join(
            stored_df, incoming_df.select(*keys), keys, "left_semi", match_nulls=True
        )

    return table.read(prune_and_semi_join)


def diff_by_key(new_df: DataFrame, old_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys whose rows differ, with the non-key columns as `new` and `old` structs.

    Keys must be unique on each side. A side's struct is null where that side lacks the key.
    """
    values = struct(*(name for name in new_df.columns if name not in keys))
    combined_df = append(
        new_df.select(*keys, values.alias("new")),
        old_df.select(*keys, values.alias("old")),
    )
    paired_df = combined_df.groupBy(*keys).agg(
        F.max("new").alias("new"), F.max("old").alias("old")
    )
    return paired_df.where(~col("new").eqNullSafe(col("old")))


def add_batch(table: StoredTable, rows: DataFrame, batch_no: int) -> None:
    """Append or upsert a batch, then compact the latest commits if too many are the same size.

    Compaction is size-tiered: size is measured in batches and grows eightfold per tier. After a
    million batches, a read opens fewer than 50 commits and no row has been rewritten more than six
    times.
    """
    table.add(
        rows.hint("rebalance", *table.partition_by) if table.partition_by else rows,
        batch_no,
    )
    while True:
        latest_commits = table.live_commits()[: _COMMITS_PER_SIZE + 1]
        sizes = [commit.number - commit.since for commit in latest_commits]
        if len(latest_commits) <= _COMMITS_PER_SIZE or sizes[-1] > sizes[0]:
            return
        table.compact(len(latest_commits))
