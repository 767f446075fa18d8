"""Period close: archive superseded ledger rows and keep the rest in the live ledger."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, isnull, lit, when

from depositlens.defaults import OPENING_DATE
from depositlens.functions.dates import DateLike, as_date, date_literal, month_start
from depositlens.functions.money import sum_money
from depositlens.operators.joins import skew_safe_join
from depositlens.operators.rows import append
from depositlens.plans.book import BALANCE_KEY
from depositlens.plans.storage.ledger_files import filter_by_files
from depositlens.sources.folders import create_file, glob_paths
from depositlens.sources.schemas import (
    LEDGER_SCHEMA,
    LEDGER_MONTH,
    to_ddl,
    create_empty_df,
)
from depositlens.sources.store import (
    PARTIAL_COMMIT,
    Commit,
    ParquetCommits,
    resolve_store_dir,
)
from depositlens.sources.tables import FILE, Source, open_tables, table_files

ARCHIVED = "archived"
CARRIED = "carried"
CURRENT = "current"
UNDATED = "undated"
_LIVE_DISPOSITIONS = (CARRIED, CURRENT, UNDATED)

_PARTITION_SCHEMA = {"disposition": "string", LEDGER_MONTH: "date"}


class ArchivedLedger(ParquetCommits):
    """A live ledger and its archive.

    Each period close writes the newly archived rows and the full live ledger in one atomic commit,
    so every row is in exactly one of the two even if the job fails. Later closes read only the live
    ledger and newly arrived source files, never the archive.
    """

    def __init__(self, spark: SparkSession, store_dir: str):
        schema = {**LEDGER_SCHEMA, **_PARTITION_SCHEMA}
        super().__init__(
            spark, f"{store_dir}/archived_ledger", schema, list(_PARTITION_SCHEMA)
        )

    def live(self) -> DataFrame:
        """Return the live ledger, which gives the same balances as the source from the cutoff on."""
        return self._scan(
            self._folders(self.live_commits()[:1], *_LIVE_DISPOSITIONS)
        ).drop("commit_no")

    def archive(self) -> DataFrame:
        """Return the superseded rows archived by all closes so far."""
        return self._scan(self._folders(self.live_commits(), ARCHIVED)).drop(
            "commit_no"
        )

    def cutoff(self) -> date | None:
        """Return the cutoff date of the latest close, or None if there has been no close."""
        if (last_commit := self.last_commit()) is None:
            return None
        (marker_path,) = glob_paths(self.spark, f"{last_commit.folder}/_CUTOFF=*")
        return date.fromisoformat(marker_path.rpartition("=")[2])

    def superseded_folders(self) -> list[str]:
        """Return the live ledger directories of earlier closes, for a cleanup job to delete."""
        return self._folders(self.live_commits()[1:], *_LIVE_DISPOSITIONS)

    def close(self, data_dir: Source, cutoff: date) -> None:
        """Ingest new source files and archive the rows superseded before `cutoff`."""
        previous_cutoff = self.cutoff()
        if previous_cutoff and cutoff < previous_cutoff:
            raise ValueError(
                f"{self.path} is closed at {previous_cutoff}, which is after {cutoff}"
            )
        files_df = table_files(self.spark, data_dir, "demand_ledger")
        ingested_files_df = self._files_taken_in()
        if missing_file := ingested_files_df.join(
            files_df, list(FILE), "left_anti"
        ).first():
            raise ValueError(
                f"{missing_file.file_path} has changed or gone since {self.path} took it in"
            )
        new_files_df = files_df.join(ingested_files_df, list(FILE), "left_anti")
        if cutoff == previous_cutoff and new_files_df.isEmpty():
            return

        new_rows_df = filter_by_files(
            open_tables(self.spark, data_dir).ledger, new_files_df
        )
        classified_df = with_disposition(
            append(self.live(), new_rows_df).select(*LEDGER_SCHEMA), cutoff
        )
        output_df = classified_df.withColumn(LEDGER_MONTH, month_start("txn_ts"))
        with self.committing(PARTIAL_COMMIT) as commit_dir:
            self._write(output_df.hint("rebalance", *_PARTITION_SCHEMA), commit_dir)
            files_df.write.parquet(f"{commit_dir}/source_files")
            create_file(self.spark, f"{commit_dir}/_CUTOFF={cutoff}")

    def _files_taken_in(self) -> DataFrame:
        if (last_commit := self.last_commit()) is None:
            return create_empty_df(self.spark, FILE)
        return self.spark.read.schema(to_ddl(FILE)).parquet(
            f"{last_commit.folder}/source_files"
        )

    def _folders(self, commits: list[Commit], *dispositions: str) -> list[str]:
        patterns = (
            f"{c.folder}/disposition={{{','.join(dispositions)}}}" for c in commits
        )
        return [
            path for pattern in patterns for path in glob_paths(self.spark, pattern)
        ]


def with_disposition(ledger_df: DataFrame, cutoff: DateLike) -> DataFrame:
    """Add a `disposition` column that classifies each row as of 00:00 on `cutoff`.

    Only rows before the cutoff are joined. The join key includes the timestamp as well as the
    account, which spreads a hot account across all tasks and avoids skew.
    """
    is_before_cutoff = col("txn_ts") < date_literal(cutoff).cast("timestamp_ntz")
    pre_cutoff_df = ledger_df.where(is_before_cutoff)
    latest_ts_df = pre_cutoff_df.groupBy(*BALANCE_KEY).agg(
        F.max("txn_ts").alias("txn_ts")
    )
    carried_df = latest_ts_df.withColumn("disposition", lit(CARRIED))
    joined_df = skew_safe_join(
        pre_cutoff_df, carried_df, [*BALANCE_KEY, "txn_ts"], match_nulls=True
    )
    remaining_df = ledger_df.where(~is_before_cutoff | isnull("txn_ts"))
    return append(
        joined_df.fillna({"disposition": ARCHIVED}),
        remaining_df.withColumn(
            "disposition", when(isnull("txn_ts"), UNDATED).otherwise(CURRENT)
        ),
    )


def ledger_archive(
    spark: SparkSession,
    data_dir: Source,
    store_dir: str | None = None,
    cutoff: DateLike = OPENING_DATE,
) -> DataFrame:
    """Split the ledger into an archive and a smaller live ledger, and return control totals.

    Rows at or after 00:00 on `cutoff` are `current`, and rows with a null timestamp are `undated`.
    Among earlier rows, all those at the latest timestamp for their account and currency are
    `carried`. These three groups stay live and the rest are `archived`. The source is not modified.

    A rerun ingests any new source files and is otherwise a no-op. A later cutoff archives more rows.
    An earlier cutoff, or a source whose files were rewritten, raises `ValueError`.
    """
    archived_ledger = ArchivedLedger(spark, resolve_store_dir(spark, store_dir))
    archived_ledger.close(data_dir, as_date(cutoff))
    return (
        append(archived_ledger.archive(), archived_ledger.live())
        .groupBy(*_PARTITION_SCHEMA, "currency")
        .agg(
            count("*").alias("row_count"),
            count_distinct("account_id").alias("account_count"),
            sum_money("balance").alias("balance_checksum"),
        )
    )
