"""Materialized balances that let downstream reports avoid a full ledger scan."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit, struct, to_date, when

from depositlens.defaults import CLOSING_DATE, HISTORY_END, HISTORY_START
from depositlens.functions.calendars import CustomCalendar, MonthEndCalendar
from depositlens.functions.dates import Cutoff, DateLike, month_start
from depositlens.functions.money import AMOUNT_TYPE, sum_money
from depositlens.operators.joins import skew_safe_join
from depositlens.operators.rows import append, collect_distinct_values
from depositlens.operators.snapshots import RECENCY_ORDER, latest, filter_as_of
from depositlens.operators.timelines import build_balance_series
from depositlens.plans.book import BALANCE_KEY
from depositlens.plans.storage.ledger_files import LedgerFiles
from depositlens.sources.folders import create_file, glob_paths
from depositlens.sources.schemas import Schema, to_ddl
from depositlens.sources.scratch import materialize
from depositlens.sources.store import (
    PARTIAL_COMMIT,
    DatePartitionedTable,
    StoredTable,
    resolve_store_dir,
)
from depositlens.sources.tables import FILE, Source, open_tables

BALANCES_SCHEMA: Schema = {
    "account_id": "string",
    "currency": "string",
    "txn_ts": "timestamp_ntz",
    "balance": AMOUNT_TYPE,
}

_COVERS = "_COVERS"


class MonthEndSnapshots(DatePartitionedTable):
    """Balances partitioned by `month_end`, with the ledger files ingested for each month.

    Each commit atomically stores the rewritten partitions, one listing of the ledger files, and
    markers for the months that are up to date with that listing. Even if a job fails, no month
    contains data from an untracked file.
    """

    def unseen_files(self, files_df: DataFrame) -> dict[date, DataFrame | None]:
        """Map each month to the files in `files_df` it has not ingested, or None if it is up to date.

        A month is omitted if any file it ingested is no longer in `files_df`.
        """
        new_files_by_month, seen_months = {}, set()
        for commit in self.newest_first():
            marker_paths = glob_paths(self.spark, f"{commit.folder}/{_COVERS}=*")
            months = {
                date.fromisoformat(path.rpartition("=")[2]) for path in marker_paths
            } - seen_months
            seen_months |= months
            if not months:
                continue
            ingested_files_df = self.spark.read.schema(to_ddl(FILE)).parquet(
                f"{commit.folder}/source_files"
            )
            if ingested_files_df.join(files_df, list(FILE), "left_anti").isEmpty():
                new_files_df = files_df.join(ingested_files_df, list(FILE), "left_anti")
                new_files_by_month |= dict.fromkeys(
                    months, None if new_files_df.isEmpty() else new_files_df
                )
        return new_files_by_month

    def record(
        self,
        dfs: Sequence[DataFrame],
        rewritten_months: set[date],
        files_df: DataFrame,
        covered_months: set[date],
    ) -> None:
        """Write `rewritten_months` and mark `covered_months` as up to date with `files_df`."""
        with self.committing(PARTIAL_COMMIT) as commit_dir:
            if rewritten_months:
                self._write_dates(append(*dfs), rewritten_months, commit_dir)
            files_df.write.parquet(f"{commit_dir}/source_files")
            for month in covered_months:
                create_file(self.spark, f"{commit_dir}/{_COVERS}={month}")


def open_month_end_snapshots(spark: SparkSession, store_dir: str) -> MonthEndSnapshots:
    """Open the snapshot table of balances per account, currency and `month_end`."""
    schema = {"month_end": "date", **BALANCES_SCHEMA}
    return MonthEndSnapshots(
        spark, f"{store_dir}/month_end_balances", schema, "month_end"
    )


def refresh_snapshots(
    ledger: LedgerFiles,
    store_dir: str,
    months: Collection[date],
    *,
    rebuild: bool = False,
) -> DatePartitionedTable:
    """Incrementally refresh the given month-end snapshots from the ledger in a single commit.

    The store tracks the ledger files ingested for each month. For stored months, only new files are
    read, regardless of their row timestamps, and only affected months are rewritten. A missing
    month is built from the preceding snapshot. A month is rebuilt if one of its files was modified
    or deleted, since rows may have been removed. `rebuild` ignores all stored snapshots.
    """
    snapshots = open_month_end_snapshots(ledger.rows.sparkSession, store_dir)
    new_files = {} if rebuild else snapshots.unseen_files(ledger.files)
    stale_months = {month for month in months if new_files.get(month) is not None}
    missing_months = set(months) - new_files.keys()
    snapshot_dfs = []
    changed_months = set()
    if stale_months:
        new_rows_df = ledger.rows_in(
            append(*{new_files[month] for month in stale_months})
        )
        rows_df, changed_months = _compute_snapshot_updates(
            snapshots, new_rows_df, stale_months
        )
        snapshot_dfs.append(rows_df)
    if missing_months:
        rows_df = ledger.rows
        if base := max(
            (month for month in new_files if month < min(missing_months)), default=None
        ):
            late_dfs = (
                []
                if new_files[base] is None
                else [filter_as_of(ledger.rows_in(new_files[base]), base)]
            )
            incremental_df = ledger.rows_between(base, max(missing_months))
            rows_df = append(snapshots.read([base]), *late_dfs, incremental_df).select(
                *BALANCES_SCHEMA
            )
        snapshot_dfs.append(_compute_month_end_balances(rows_df, missing_months))
    if snapshot_dfs:
        snapshots.record(
            snapshot_dfs,
            changed_months | missing_months,
            ledger.files,
            stale_months | missing_months,
        )
    return snapshots


def _compute_month_end_balances(
    ledger_df: DataFrame, months: Collection[date]
) -> DataFrame:
    calendar = CustomCalendar(months)
    return build_balance_series(ledger_df, BALANCE_KEY, calendar).withColumn(
        "month_end", calendar.date_of()
    )


def _compute_snapshot_updates(
    snapshots: DatePartitionedTable, new_rows_df: DataFrame, months: Collection[date]
) -> tuple[DataFrame, set[date]]:
    """Return the merged rows of the stored months that `new_rows_df` changes, and those months."""
    keys = ["month_end", *BALANCE_KEY]
    incoming_df = materialize(
        _compute_month_end_balances(new_rows_df, months), "arrived-balances"
    )
    stored_df = snapshots.read(collect_distinct_values(incoming_df, "month_end"))
    stored_df = stored_df.select(*keys, struct(*RECENCY_ORDER).alias("stored"))
    is_newer = col("stored").isNull() | (struct(*RECENCY_ORDER) > col("stored"))
    updates_df = skew_safe_join(incoming_df, stored_df, keys, match_nulls=True).where(
        is_newer
    )
    changed_months = collect_distinct_values(updates_df, "month_end")
    combined_df = append(
        snapshots.read(changed_months),
        incoming_df.where(col("month_end").isin(changed_months)),
    )
    return latest(combined_df, keys), changed_months


def month_end_snapshot_backfill(
    spark: SparkSession,
    data_dir: Source,
    store_dir: str | None = None,
    first: DateLike = HISTORY_START,
    last: DateLike = HISTORY_END,
    rebuild: bool = False,
) -> DataFrame:
    """Backfill and refresh the month-end snapshots, and return control totals for each month.

    Only months that are missing or affected by new ledger rows are written. With `rebuild`, all
    months from `first` to `last` are recomputed from the full ledger. `carried_count` is the number
    of balances carried forward with no transaction in the month.
    """
    months = MonthEndCalendar(first, last).dates
    store_dir = resolve_store_dir(spark, store_dir)
    ledger = LedgerFiles(spark, data_dir, store_dir)
    snapshots = refresh_snapshots(ledger, store_dir, months, rebuild=rebuild)
    return (
        snapshots.read(months)
        .groupBy("month_end", "currency")
        .agg(
            count("*").alias("pair_count"),
            count_if(to_date("txn_ts") < month_start("month_end")).alias(
                "carried_count"
            ),
            count_if(col("balance").isNull()).alias("null_count"),
            sum_money("balance").alias("balance_sum"),
        )
    )


def merged_balances(spark: SparkSession, store_dir: str) -> StoredTable:
    """Open the current balances table, which records the last `merge_action` for each row."""
    schema = {**BALANCES_SCHEMA, "merge_action": "string"}
    return StoredTable(spark, f"{store_dir}/merged_balances", schema, keys=BALANCE_KEY)


def merge_ledger_rows(balances: StoredTable, ledger_df: DataFrame) -> None:
    """Upsert the ledger rows that are newer than the stored balance. Only those are written."""
    stored_df = balances.read().select(
        *BALANCE_KEY, struct(*RECENCY_ORDER).alias("stored")
    )
    merge_action = when(col("stored").isNull(), "inserted").when(
        struct(*RECENCY_ORDER) > col("stored"), "updated"
    )
    joined_df = skew_safe_join(
        latest(ledger_df, BALANCE_KEY), stored_df, BALANCE_KEY, match_nulls=True
    )
    balances.add(
        joined_df.withColumn("merge_action", merge_action).dropna(subset="merge_action")
    )


def balance_snapshot_merge(
    spark: SparkSession,
    data_dir: Source,
    store_dir: str | None = None,
    loaded_through: DateLike = CLOSING_DATE,
) -> DataFrame:
    """Upsert the ledger rows loaded after `loaded_through` into the current balances table.

    If the table does not exist, it is initialized from the rows loaded on or before that date.
    Late-arriving rows never overwrite newer ones, so the merge is idempotent.
    """
    ledger_df = open_tables(spark, data_dir).ledger
    balances = merged_balances(spark, resolve_store_dir(spark, store_dir))
    is_initial_load = Cutoff.END_OF_DAY.admits("loaded_ts", loaded_through)
    if balances.last_commit() is None:
        initial_df = latest(ledger_df.where(is_initial_load), BALANCE_KEY)
        balances.replace(initial_df.withColumn("merge_action", lit("kept")))
    merge_ledger_rows(balances, ledger_df.where(~is_initial_load))
    return balances.read()
