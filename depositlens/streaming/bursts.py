"""Sessionize the ledger stream into transaction bursts, accepting arbitrarily late data.

Spark's streaming session windows drop rows behind the watermark and never reopen a session. This
job keeps its state in stored tables instead, partitioned by month, with nothing in memory between
batches. Each batch sessionizes its new transactions and merges the result with the stored bursts in
the months within the session gap. The few bursts that cross a month boundary are stored in the null
month partition.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array_append,
    col,
    explode,
    lit,
    months_between,
    sequence,
    transform,
    when,
)

from depositlens.functions.dates import month_start
from depositlens.operators.rows import append
from depositlens.operators.sessions import merge_sessions
from depositlens.sources.scratch import materialize
from depositlens.sources.store import StoredTable, resolve_store_dir
from depositlens.streaming.feeds import (
    AVAILABLE_NOW,
    StreamOptions,
    add_batch,
    run_foreach_batch,
    open_feeds,
    diff_by_key,
    read_matching_rows,
)

_TRANSACTION_SCHEMA = {
    "account_id": "string",
    "txn_id": "bigint",
    "txn_ts": "timestamp_ntz",
}
_BURST_SPAN_SCHEMA = {
    "burst_start": "timestamp_ntz",
    "burst_end": "timestamp_ntz",
    "txn_count": "bigint",
}
_BURST_KEY = ("account_id", "burst_start", "txn_month")


def counted_transactions(spark: SparkSession, store_dir: str) -> StoredTable:
    """Return the deduplicated table of transactions already counted in a burst."""
    path = f"{store_dir}/counted_transactions"
    schema = {**_TRANSACTION_SCHEMA, "txn_month": "date"}
    return StoredTable(spark, path, schema, partition_by=["txn_month"])


def transaction_bursts(spark: SparkSession, store_dir: str) -> StoredTable:
    """Return the table of all bursts. A null count is a tombstone for one merged into another."""
    schema = {"account_id": "string", **_BURST_SPAN_SCHEMA, "txn_month": "date"}
    path = f"{store_dir}/transaction_bursts"
    return StoredTable(spark, path, schema, keys=_BURST_KEY, partition_by=["txn_month"])


def stream_transaction_bursts(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    gap_minutes: int = 30,
    pace: StreamOptions = AVAILABLE_NOW,
) -> DataFrame:
    """Group each account's transactions into bursts, merging bursts that a late row connects.

    A burst continues while consecutive transactions, in any currency, are at most `gap_minutes`
    apart. Rows are deduplicated on account, transaction ID and timestamp. Each batch upserts only
    new or changed bursts. Returns the current bursts after all input is processed.
    """
    store_dir = resolve_store_dir(spark, store_dir)
    gap = timedelta(minutes=gap_minutes)
    counted_table = counted_transactions(spark, store_dir)
    bursts_table = transaction_bursts(spark, store_dir)
    bursts_table.pin_parameters(gap_minutes=gap_minutes)

    def upsert_bursts(batch_df: DataFrame, batch_no: int) -> None:
        incoming_df = batch_df.distinct().withColumn("txn_month", month_start("txn_ts"))
        incoming_df = materialize(incoming_df, "arrived")
        stored_df = read_matching_rows(
            counted_table, incoming_df, list(_TRANSACTION_SCHEMA)
        )
        add_batch(
            counted_table,
            incoming_df.join(stored_df, list(_TRANSACTION_SCHEMA), "left_anti"),
            batch_no,
        )
        # Read back the committed transactions so a batch replayed after a restart sees the same rows.
        add_batch(
            bursts_table,
            _get_changed_bursts(counted_table.added_by(batch_no), bursts_table, gap),
            batch_no,
        )

    ledger_stream = open_feeds(spark, data_dir, pace).ledger.dropna(
        subset=["account_id", "txn_ts"]
    )
    run_foreach_batch(
        ledger_stream.select(*_TRANSACTION_SCHEMA), upsert_bursts, bursts_table, pace
    )
    return bursts_table.read().dropna(subset="txn_count").drop("txn_month")


def _get_changed_bursts(
    transactions_df: DataFrame, bursts_table: StoredTable, gap: timedelta
) -> DataFrame:
    """Return new and updated bursts, plus null-count tombstones for the superseded ones."""
    events_df = transactions_df.selectExpr(
        "account_id", "txn_ts AS burst_start", "txn_ts AS burst_end", "1L AS txn_count"
    )
    new_bursts_df = materialize(
        merge_sessions(events_df, ["account_id"], gap, *_BURST_SPAN_SCHEMA), "bursts"
    )
    merge_bounds = col("burst_start") - lit(gap), col("burst_end") + lit(gap)
    first_month, last_month = map(month_start, merge_bounds)
    month_offsets = sequence(
        lit(0), F.round(months_between(last_month, first_month)).cast("int")
    )
    months = transform(month_offsets, lambda offset: add_months(first_month, offset))
    lookup_keys_df = new_bursts_df.withColumn(
        "txn_month", explode(array_append(months, lit(None)))
    )
    stored_df = read_matching_rows(
        bursts_table, lookup_keys_df, ["account_id", "txn_month"]
    ).dropna(subset="txn_count")
    stored_df = materialize(stored_df, "bursts")

    merged_df = merge_sessions(
        append(new_bursts_df, stored_df), ["account_id"], gap, *_BURST_SPAN_SCHEMA
    )
    start_month = month_start("burst_start")
    merged_df = merged_df.withColumn(
        "txn_month", when(start_month == month_start("burst_end"), start_month)
    )
    return diff_by_key(merged_df, stored_df, _BURST_KEY).select(*_BURST_KEY, "new.*")
