"""Persistent catalog tables that are bucketed and sorted by a key, and loaded incrementally.

Two such tables with the same bucket count can be grouped and joined on their key without a shuffle.
Each load is a separate commit, which is registered in the catalog only once it is complete.

Each bucket is read by one task, so a key with a large share of the rows would create a straggler in
every query. Rows with such hot keys or a null key go to a separate partition (`is_busy`) written by
many tasks. A query can then process regular keys without a shuffle and rebalance the few hot keys
across the cluster.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from depositlens.operators.rows import append, collect_distinct_values
from depositlens.sources.catalog_tables import (
    create_table_if_not_exists,
    set_partition_location,
)
from depositlens.sources.folders import create_file, glob_paths, qualify_path
from depositlens.sources.schemas import Schema, conform_to_schema
from depositlens.sources.store import FULL_COMMIT, PARTIAL_COMMIT, Commit, CommitFolders

MIN_HOT_KEY_ROWS = 1_000_000

# Hot keys are inlined in filters. Any beyond this limit are stored and queried as regular keys.
_MAX_HOT_KEYS = 1000
_PARTITION_SCHEMA: Schema = {"load_no": "int", "is_busy": "boolean"}
_LOAD_LABEL_FILENAME = "_LOAD"


class BucketedTable(CommitFolders):
    """The catalog table `name`, bucketed by the first of `sort_columns` and sorted by all of them.

    Opening the table registers it and its committed loads, which restores a catalog entry that is
    missing or was left stale by an interrupted run. The bucket count can never change.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        name: str,
        schema: Schema,
        sort_columns: Sequence[str],
        buckets: int,
        min_busy_rows: int = MIN_HOT_KEY_ROWS,
    ):
        super().__init__(spark, path)
        self.name = name
        self.schema = schema
        self.key = sort_columns[0]
        self.order = sort_columns
        self.buckets = buckets
        self.min_busy_rows = min_busy_rows
        self.pin_parameters(buckets=buckets)
        layout_ddl = (
            f"PARTITIONED BY ({', '.join(_PARTITION_SCHEMA)})"
            f" CLUSTERED BY ({self.key}) SORTED BY ({', '.join(sort_columns)}) INTO {buckets} BUCKETS"
        )
        create_table_if_not_exists(
            spark, name, {**schema, **_PARTITION_SCHEMA}, layout_ddl, path
        )
        self._publish(self.live_commits()[::-1])

    def read(self) -> DataFrame:
        """Return all rows, without the internal partition columns."""
        return self.spark.table(self.name).select(*self.schema)

    def labels(self) -> list[str]:
        """Return the labels of the committed loads, oldest first."""
        patterns = (
            f"{commit.folder}/is_busy=false/{_LOAD_LABEL_FILENAME}=*"
            for commit in self.live_commits()[::-1]
        )
        return [
            glob_paths(self.spark, pattern)[0].rpartition("=")[2]
            for pattern in patterns
        ]

    def busy_keys(self) -> set:
        """Return the keys that exceeded the mean rows per bucket and `min_busy_rows` in a load."""
        return collect_distinct_values(
            self.spark.table(self.name).where("is_busy"), self.key
        ) - {None}

    def split(self, hot_keys: Collection) -> tuple[DataFrame, DataFrame]:
        """Return the rows of regular keys, still bucketed, and those of `hot_keys`, rebalanced.

        `hot_keys` must include the table's own hot keys. Both results exclude rows with a null key.
        """
        df = self.spark.table(self.name)
        key = col(self.key)
        regular_df = df.where(~col("is_busy") & ~key.isin(*hot_keys))
        hot_df = df.where(key.isin(*hot_keys)).hint("rebalance")
        return regular_df.select(*self.schema), hot_df.select(*self.schema)

    def add(self, df: DataFrame, label: str) -> None:
        """Append `df` as a new load, unless a load with the same label is already committed."""
        if label not in self.labels():
            self._commit(df, PARTIAL_COMMIT, label)

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with `df`. Raise a `ValueError` if it has more than one load."""
        if len(self.live_commits()) > 1:
            raise ValueError(
                f"{self.name} has several loads, which cannot be replaced at once"
            )
        self._commit(df, FULL_COMMIT, FULL_COMMIT)

    def _commit(self, df: DataFrame, commit_type: str, label: str) -> None:
        df = conform_to_schema(df, self.schema)
        key = col(self.key)
        df = df.withColumn(
            "is_busy", key.isNull() | key.isin(*self._busy_keys_with(df))
        )
        regular_df = df.where(~col("is_busy")).repartition(self.buckets, key)
        writer = append(regular_df, df.where("is_busy").hint("rebalance")).write
        writer = (
            writer.partitionBy("is_busy")
            .bucketBy(self.buckets, self.key)
            .sortBy(*self.order)
        )
        with self.committing(commit_type) as commit_dir:
            # Bucketed writes require a table. This one is external, so dropping it keeps its files.
            staging_table = f"{self.name}_{uuid4().hex}"
            writer.saveAsTable(
                staging_table, "parquet", path=qualify_path(self.spark, commit_dir)
            )
            self.spark.sql("DROP TABLE IDENTIFIER({name})", name=staging_table)
            for is_hot in ("false", "true"):
                create_file(
                    self.spark,
                    f"{commit_dir}/is_busy={is_hot}/{_LOAD_LABEL_FILENAME}={label}",
                )
        commits = self.live_commits()
        self._publish(commits[:1], len(commits) - 1)

    def _busy_keys_with(self, df: DataFrame) -> set:
        """Return the known hot keys plus any new ones in `df`. A key stays hot once flagged."""
        known_keys = self.busy_keys()
        threshold = max(df.count() // self.buckets, self.min_busy_rows)
        key_counts_df = df.dropna(subset=self.key).groupBy(self.key).count()
        new_keys_df = key_counts_df.where(
            (col("count") > threshold) & ~col(self.key).isin(*known_keys)
        )
        top_key_counts = new_keys_df.orderBy(desc("count")).take(
            _MAX_HOT_KEYS - len(known_keys)
        )
        return known_keys | {key for key, _ in top_key_counts}

    def _publish(self, commits: Sequence[Commit], first_load_no: int = 0) -> None:
        for load_no, commit in enumerate(commits, first_load_no):
            for is_hot in ("false", "true"):
                partition_spec = f"load_no = {load_no}, is_busy = {is_hot}"
                location = f"{commit.folder}/is_busy={is_hot}"
                set_partition_location(self.spark, self.name, partition_spec, location)
