"""Output tables with atomic commits, so an interrupted job never exposes a partial write.

Every write goes to a new folder, `<table>/commit_no=<n>/attempt=<kind>-<id>`, and becomes visible
only once a commit marker is written next to the data. No atomic rename is needed, so this is as
safe on an object store as on HDFS. Nothing is overwritten, so writes never affect concurrent
readers. Each table supports a single writer at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import date
from hashlib import sha256
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import max_by

from depositlens.sources.folders import create_file, glob_paths
from depositlens.sources.schemas import (
    Schema,
    conform_to_schema,
    to_ddl,
    create_empty_df,
)
from depositlens.sources.scratch import new_scratch_path

# A commit holds either a full snapshot of the table or an increment to apply to it.
FULL_COMMIT = "full"
PARTIAL_COMMIT = "part"

_COMMIT_MARKER = "_COMMITTED"
_DATE_MARKER = "_DATE"


def resolve_store_dir(spark: SparkSession, store_dir: str | None) -> str:
    """Return `store_dir`, from which a job can resume, or a new scratch path for a one-off run."""
    return store_dir or new_scratch_path(spark, "store")


class Commit(NamedTuple):
    """A completed write, covering the commit numbers from `since` through `number`."""

    number: int
    since: int
    folder: str


class CommitFolders:
    """Numbered, immutable commit folders under a base path."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def newest_first(self) -> Iterator[Commit]:
        """Yield completed commits, newest first. Older commits are listed lazily."""
        for number in sorted(self._numbered_folders(), reverse=True):
            yield from self._commits_numbered(number)

    def last_commit(self) -> Commit | None:
        """Return the latest completed commit, or None if there is none."""
        return next(self.newest_first(), None)

    def live_commits(self) -> list[Commit]:
        """Return the table's active commits, newest first, without opening superseded ones."""
        live: list[Commit] = []
        for number in sorted(self._numbered_folders(), reverse=True):
            if not live or number < live[-1].since:
                live += self._commits_numbered(number)[:1]
        return live

    def superseded_folders(self) -> list[str]:
        """Return the folders that new readers no longer need, for a cleanup job to delete."""
        live = self.live_commits()
        return [
            path
            for number, path in self._numbered_folders().items()
            if any(commit.since <= number < commit.number for commit in live)
        ]

    def pin_parameters(self, **parameters: object) -> None:
        """Record a hash of the parameters on first use, and raise if a later run's differ."""
        digest = sha256(repr(sorted(parameters.items())).encode()).hexdigest()
        digest_paths = glob_paths(self.spark, f"{self.path}/_parameters/*")
        if not digest_paths:
            create_file(self.spark, f"{self.path}/_parameters/{digest}")
        elif not digest_paths[0].endswith(digest):
            raise ValueError(
                f"{self.path} was built with other {' or '.join(parameters)}"
            )

    def next_number(self) -> int:
        """Return the next commit number, or 0 if nothing has been committed."""
        last = self.last_commit()
        return last.number + 1 if last else 0

    @contextmanager
    def committing(self, kind: str, number: int | None = None) -> Iterator[str]:
        """Yield a new folder to write to, and commit it unless the block raises.

        `kind` is `FULL_COMMIT`, `PARTIAL_COMMIT`, or the number of the earliest commit that this
        one supersedes.
        """
        number = self.next_number() if number is None else number
        folder = f"{self.path}/commit_no={number}/attempt={kind}-{uuid4().hex}"
        yield folder
        create_file(self.spark, f"{folder}/{_COMMIT_MARKER}")

    def _numbered_folders(self) -> dict[int, str]:
        folders = glob_paths(self.spark, f"{self.path}/commit_no=*")
        return {int(_parse_partition_value(folder)): folder for folder in folders}

    def _commits_numbered(self, number: int) -> list[Commit]:
        """Return the commits with this number: compactions, widest first, then the partial one."""
        commits = []
        for folder in _list_folders_with_marker(
            self.spark, f"{self.path}/commit_no={number}", _COMMIT_MARKER
        ):
            kind = _parse_commit_kind(folder)
            commits.append(
                Commit(
                    number,
                    int({FULL_COMMIT: 0, PARTIAL_COMMIT: number}.get(kind, kind)),
                    folder,
                )
            )
        return sorted(commits)


class ParquetCommits(CommitFolders):
    """Parquet commits that share a schema. `compression` defaults to the session's codec."""

    compression: str | None = None

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: Schema,
        partition_by: Sequence[str] = (),
    ):
        super().__init__(spark, path)
        self.schema = schema
        self.partition_by = partition_by

    def _write(self, df: DataFrame, folder: str) -> None:
        writer = conform_to_schema(df, self.schema).write.partitionBy(
            *self.partition_by
        )
        writer.parquet(folder, compression=self.compression)

    def _scan(self, folders: Sequence[str]) -> DataFrame:
        """Read the given folders, including each row's `commit_no`."""
        schema = {**self.schema, "commit_no": "bigint"}
        if not folders:
            return create_empty_df(self.spark, schema)
        reader = self.spark.read.schema(to_ddl(schema)).option("basePath", self.path)
        return reader.parquet(*folders).select(*schema)


class StoredTable(ParquetCommits):
    """A table that supports overwrite, append and upsert.

    With `keys`, an added row replaces the stored row with the same keys (compared null-safely), so
    an upsert writes only the changed rows. Keys must then be unique within each write.

    Streaming jobs pass their batch ID as the commit `number`. A write whose number is already
    committed is skipped, which makes replaying a batch after a restart idempotent.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: Schema,
        *,
        keys: Sequence[str] = (),
        partition_by: Sequence[str] = (),
    ):
        super().__init__(spark, path, schema, partition_by)
        self.keys = keys

    def read(
        self, prefilter: Callable[[DataFrame], DataFrame] = lambda df: df
    ) -> DataFrame:
        """Return the current rows, or an empty DataFrame before the first commit.

        `prefilter` filters by key or partition before row versions are merged, so that only the
        required rows are shuffled.
        """
        return self._merged(self.live_commits(), prefilter)

    def added_by(self, number: int) -> DataFrame:
        """Return the rows written by the `add` call with this commit number."""
        folders = (commit.folder for commit in self._commits_numbered(number))
        return self._scan(
            [
                folder
                for folder in folders
                if _parse_commit_kind(folder) == PARTIAL_COMMIT
            ]
        ).drop("commit_no")

    def replace(self, df: DataFrame, number: int | None = None) -> None:
        """Overwrite the table with `df`."""
        self._commit(df, FULL_COMMIT, number)

    def add(self, df: DataFrame, number: int | None = None) -> None:
        """Append `df`, or upsert it if the table has keys."""
        self._commit(df, PARTIAL_COMMIT, number)

    def compact(self, max_commits: int | None = None) -> None:
        """Compact all live commits, or only the latest `max_commits`, into one."""
        commits = self.live_commits()[:max_commits]
        if len(commits) > 1:
            with self.committing(str(commits[-1].since), commits[0].number) as folder:
                merged_df = self._merged(commits, lambda df: df)
                self._write(merged_df.hint("rebalance", *self.partition_by), folder)

    def _merged(
        self, commits: list[Commit], prefilter: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        if not commits:
            return create_empty_df(self.spark, self.schema)
        df = prefilter(self._scan([commit.folder for commit in commits]))
        if self.keys and len(commits) > 1:
            value_columns = [name for name in self.schema if name not in self.keys]
            latest_values = (
                max_by(name, "commit_no").alias(name) for name in value_columns
            )
            df = df.groupBy(*self.keys).agg(*latest_values)
        return df.select(*self.schema)

    def _commit(self, df: DataFrame, kind: str, number: int | None) -> None:
        if number is None or number >= self.next_number():
            with self.committing(kind, number) as folder:
                self._write(df, folder)


class DatePartitionedTable(ParquetCommits):
    """A date-partitioned table whose partitions are read and overwritten independently."""

    def __init__(
        self, spark: SparkSession, path: str, schema: Schema, date_column: str
    ):
        super().__init__(spark, path, schema, [date_column])
        self.date_column = date_column

    def folders(self) -> dict[date, str]:
        """Return the current partition folder for each stored date."""
        folder_by_date = {}
        for commit in self.newest_first():
            for folder in _list_folders_with_marker(
                self.spark, commit.folder, _DATE_MARKER
            ):
                folder_by_date.setdefault(
                    date.fromisoformat(_parse_partition_value(folder)), folder
                )
        return folder_by_date

    def read(self, dates: Iterable[date]) -> DataFrame:
        """Read the partitions for `dates`, raising `LookupError` if any is missing."""
        folders = self.folders()
        requested_dates = sorted(set(dates))
        if missing := [str(day) for day in requested_dates if day not in folders]:
            raise LookupError(f"{self.path} does not hold {', '.join(missing)}")
        return self._scan([folders[day] for day in requested_dates]).drop("commit_no")

    def replace(self, df: DataFrame, dates: Iterable[date]) -> None:
        """Overwrite the partitions for `dates` with `df`. Dates without rows are stored empty."""
        with self.committing(PARTIAL_COMMIT) as folder:
            self._write_dates(df, dates, folder)

    def _write_dates(self, df: DataFrame, dates: Iterable[date], folder: str) -> None:
        self._write(df, folder)
        for day in set(dates):
            create_file(self.spark, f"{folder}/{self.date_column}={day}/{_DATE_MARKER}")


def _list_folders_with_marker(
    spark: SparkSession, parent: str, marker: str
) -> list[str]:
    """Return the subfolders of `parent` that contain the marker file, in sorted order."""
    return [
        path.rpartition("/")[0] for path in glob_paths(spark, f"{parent}/*/{marker}")
    ]


def _parse_partition_value(folder: str) -> str:
    """Extract the value from a `key=value` folder name."""
    return folder.rpartition("=")[2]


def _parse_commit_kind(folder: str) -> str:
    return _parse_partition_value(folder).partition("-")[0]
