"""File-level access to the ledger, for incremental reads and date-range file pruning."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, unix_micros, xxhash64

from depositlens.functions.dates import Cutoff
from depositlens.operators.rows import append
from depositlens.operators.snapshots import filter_after, filter_as_of
from depositlens.sources.store import StoredTable
from depositlens.sources.tables import FILE, Source, open_tables, table_files

_FILE_STATS_SCHEMA = {**FILE, "first_ts": "timestamp_ntz", "last_ts": "timestamp_ntz"}

_MAX_NAMED_FILES = 500
_MAX_BROADCAST_FILES = 5_000_000


def filter_by_files(df: DataFrame, files_df: DataFrame) -> DataFrame:
    """Return the rows of `df` that come from the files listed in `files_df`.

    Short lists use an IN filter on the file path. For longer lists, Spark prunes files outside the
    list's modification time range, and the rest are semi-joined on a 64-bit hash of the path.
    """
    file_path = col("_metadata.file_path")
    path_rows = files_df.select("file_path").take(_MAX_NAMED_FILES + 1)
    if len(path_rows) <= _MAX_NAMED_FILES:
        return df.where(file_path.isin([path for (path,) in path_rows]))
    mtime = unix_micros("file_modification_time")
    file_count, min_mtime, max_mtime = files_df.agg(
        count("*"), F.min(mtime), F.max(mtime)
    ).first()
    keys_df = files_df.groupBy(xxhash64("file_path").alias("file_key")).count()
    keys_df = broadcast(keys_df) if file_count <= _MAX_BROADCAST_FILES else keys_df
    pruned_df = df.where(
        unix_micros("_metadata.file_modification_time").between(min_mtime, max_mtime)
    )
    return pruned_df.join(keys_df, xxhash64(file_path) == col("file_key"), "left_semi")


class LedgerFiles:
    """The ledger's current `files` and `rows`, with per-file min/max timestamps kept in the store.

    Spark does not push `timestamp_ntz` filters down to Parquet, so a timestamp filter alone would
    scan the full history. Each file's statistics are computed once, when it is first seen.
    """

    def __init__(self, spark: SparkSession, data_dir: Source, store_dir: str):
        # List the files before opening the ledger, so that every recorded file is readable.
        self.files = table_files(spark, data_dir, "demand_ledger")
        self.rows = open_tables(spark, data_dir).ledger
        stats_table = StoredTable(
            spark, f"{store_dir}/ledger_files", _FILE_STATS_SCHEMA
        )
        stats_df = stats_table.read().join(self.files, list(FILE), "left_semi")
        new_files_df = self.files.join(stats_table.read(), list(FILE), "left_anti")
        if not new_files_df.isEmpty():
            min_max_exprs = F.min("txn_ts").alias("first_ts"), F.max("txn_ts").alias(
                "last_ts"
            )
            timestamps_df = self.rows_in(new_files_df).select(
                "_metadata.file_path", "txn_ts"
            )
            new_stats_df = timestamps_df.groupBy("file_path").agg(*min_max_exprs)
            stats_table.replace(
                append(stats_df, new_files_df.join(new_stats_df, "file_path", "left"))
            )
            stats_df = stats_table.read()
        self._spans = stats_df

    def rows_in(self, files_df: DataFrame) -> DataFrame:
        """Return the ledger rows from the files listed in `files_df`."""
        return filter_by_files(self.rows, files_df)

    def rows_between(self, start_date: date, end_date: date) -> DataFrame:
        """Return the rows dated in (`start_date`, `end_date`], reading only overlapping files."""
        is_on_or_before = Cutoff.END_OF_DAY.admits
        files_df = self._spans.where(
            ~is_on_or_before("last_ts", start_date)
            & is_on_or_before("first_ts", end_date)
        )
        return filter_as_of(filter_after(self.rows_in(files_df), start_date), end_date)
