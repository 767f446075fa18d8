"""Tables maintained from the ledger stream: transactions, current balances and daily ranges."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, struct, to_date

from depositlens.functions.dates import month_start
from depositlens.functions.money import AMOUNT_TYPE, sum_money
from depositlens.operators.joins import skew_safe_join
from depositlens.operators.rows import append
from depositlens.operators.snapshots import latest
from depositlens.plans.book import BALANCE_KEY
from depositlens.plans.storage.balances import BALANCES_SCHEMA
from depositlens.sources.schemas import LEDGER_SCHEMA
from depositlens.sources.scratch import materialize
from depositlens.sources.store import StoredTable, resolve_store_dir
from depositlens.streaming.feeds import (
    AVAILABLE_NOW,
    StreamOptions,
    add_batch,
    run_foreach_batch,
    open_feeds,
    read_matching_rows,
)

# Deduplication key: rows that match on these columns are deliveries of the same transaction.
_TRANSACTION_COLUMNS = ("txn_id", *BALANCE_KEY, "txn_ts", "balance")

_DAY_KEY = (*BALANCE_KEY, "txn_date")
_DAILY_BALANCE_COLUMNS = (
    "first_balance",
    "last_balance",
    "low_balance",
    "high_balance",
)


def landed_ledger(spark: SparkSession, store_dir: str) -> StoredTable:
    """Return the deduplicated ledger table."""
    schema = {**LEDGER_SCHEMA, "txn_month": "date"}
    return StoredTable(
        spark, f"{store_dir}/landed_ledger", schema, partition_by=["txn_month"]
    )


def stream_ledger_landing(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    pace: StreamOptions = AVAILABLE_NOW,
) -> DataFrame:
    """Ingest the ledger stream, dropping duplicate transactions however late they arrive.

    Returns daily control totals for the stored table.
    """
    landed_table = landed_ledger(spark, resolve_store_dir(spark, store_dir))

    def append_new_transactions(batch_df: DataFrame, batch_no: int) -> None:
        deduplicated_df = batch_df.groupBy(*_TRANSACTION_COLUMNS).agg(
            F.min("loaded_ts").alias("loaded_ts")
        )
        incoming_df = materialize(
            deduplicated_df.withColumn("txn_month", month_start("txn_ts")), "arrived"
        )
        stored_df = read_matching_rows(
            landed_table, incoming_df, _TRANSACTION_COLUMNS
        ).select(*_TRANSACTION_COLUMNS)
        new_df = skew_safe_join(
            incoming_df, stored_df, _TRANSACTION_COLUMNS, "left_anti", match_nulls=True
        )
        add_batch(landed_table, new_df, batch_no)

    run_foreach_batch(
        open_feeds(spark, data_dir, pace).ledger,
        append_new_transactions,
        landed_table,
        pace,
    )
    return (
        landed_table.read()
        .groupBy(to_date("txn_ts").alias("txn_date"))
        .agg(
            count("*").alias("txn_count"),
            count_distinct("account_id").alias("account_count"),
            sum_money("balance").alias("balance_checksum"),
        )
    )


def current_balances(spark: SparkSession, store_dir: str) -> StoredTable:
    """Return the table of latest balances per account and currency."""
    return StoredTable(
        spark, f"{store_dir}/current_balances", BALANCES_SCHEMA, keys=BALANCE_KEY
    )


def stream_latest_balance(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    pace: StreamOptions = AVAILABLE_NOW,
) -> DataFrame:
    """Keep the current balances table up to date. A late row never overwrites a newer one.

    The state store holds one row per account and currency; each batch upserts the rows it updated.
    """
    balances_table = current_balances(spark, resolve_store_dir(spark, store_dir))
    updates_stream = latest(open_feeds(spark, data_dir, pace).ledger, BALANCE_KEY)
    run_foreach_batch(
        updates_stream,
        partial(add_batch, balances_table),
        balances_table,
        pace,
        output_mode="update",
    )
    return balances_table.read()


def daily_ranges(spark: SparkSession, store_dir: str) -> StoredTable:
    """Return the table of balance ranges per account, currency and day with transactions."""
    schema = {
        "account_id": "string",
        "currency": "string",
        "txn_date": "date",
        **dict.fromkeys(_DAILY_BALANCE_COLUMNS, AMOUNT_TYPE),
        "first_ts": "timestamp_ntz",
        "last_ts": "timestamp_ntz",
        "txn_month": "date",
    }
    path = f"{store_dir}/daily_ranges"
    return StoredTable(
        spark, path, schema, keys=[*_DAY_KEY, "txn_month"], partition_by=["txn_month"]
    )


def stream_daily_balance_range(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    pace: StreamOptions = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain each account's first, last, lowest and highest balance per day, by event time.

    A late row updates only the day it belongs to.
    """
    ranges_table = daily_ranges(spark, resolve_store_dir(spark, store_dir))

    def upsert_ranges(batch_df: DataFrame, batch_no: int) -> None:
        txn_ranges_df = batch_df.dropna(subset=["txn_ts", "balance"]).withColumns(
            {"txn_date": to_date("txn_ts")}
            | dict.fromkeys(_DAILY_BALANCE_COLUMNS, col("balance"))
            | dict.fromkeys(("first_ts", "last_ts"), col("txn_ts"))
        )
        incoming_df = materialize(_merge_ranges(txn_ranges_df), "arrived")
        merged_df = _merge_ranges(
            append(incoming_df, read_matching_rows(ranges_table, incoming_df, _DAY_KEY))
        )
        add_batch(ranges_table, merged_df, batch_no)

    run_foreach_batch(
        open_feeds(spark, data_dir, pace).ledger, upsert_ranges, ranges_table, pace
    )
    return ranges_table.read().select(*_DAY_KEY, *_DAILY_BALANCE_COLUMNS)


def _merge_ranges(ranges_df: DataFrame) -> DataFrame:
    """Merge partial ranges for the same day, breaking timestamp ties by the higher balance."""
    first = F.min(struct("first_ts", -col("first_balance"), "first_balance"))
    last = F.max(struct("last_ts", "last_balance"))
    return (
        ranges_df.groupBy(*_DAY_KEY)
        .agg(
            *(first[name].alias(name) for name in ("first_ts", "first_balance")),
            *(last[name].alias(name) for name in ("last_ts", "last_balance")),
            F.min("low_balance").alias("low_balance"),
            F.max("high_balance").alias("high_balance"),
        )
        .withColumn("txn_month", month_start("txn_date"))
    )
