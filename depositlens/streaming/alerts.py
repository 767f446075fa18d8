"""Alerts on sharp balance drops, corrected when late data arrives.

The job stores each posting as a balance change (a *step*) that references the previous posting, and
ends each account's sequence with a sentinel step at the maximum timestamp. A new row therefore
always falls within a stored step, which holds both adjacent postings. That step ends either in the
row's own month or in the next month in which the account has steps, found through a small index. A
batch reads only those month partitions, however late its rows are, and writes only new or changed
steps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_union,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    get,
    lit,
    sort_array,
    struct,
    when,
)

from depositlens.functions.dates import month_start
from depositlens.functions.money import (
    AMOUNT_TYPE,
    REPORT_RATES,
    WIDE_AMOUNT_TYPE,
    Rates,
)
from depositlens.operators.joins import skew_safe_join
from depositlens.operators.rows import append
from depositlens.operators.snapshots import postings
from depositlens.operators.windows import SlicedWindow
from depositlens.plans.book import BALANCE_KEY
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

_POSTING_KEY = (*BALANCE_KEY, "txn_ts")
_BALANCE_CHANGE_SCHEMA = {
    "account_id": "string",
    "currency": "string",
    "txn_ts": "timestamp_ntz",
    "previous_balance": AMOUNT_TYPE,
    "balance": AMOUNT_TYPE,
    "drop_vnd": WIDE_AMOUNT_TYPE,
    "is_alert": "boolean",
}
# A stored step is rewritten only if one of these columns changes.
_BALANCE_CHANGE_COLUMNS = ("previous_ts", "previous_balance", "balance")
_MAX_TIMESTAMP = "TIMESTAMP_NTZ '9999-12-31 23:59:59.999999'"


def balance_alerts(spark: SparkSession, store_dir: str) -> StoredTable:
    """Return the table of all alerts in their latest state. `is_alert` is false if retracted."""
    return StoredTable(
        spark, f"{store_dir}/balance_alerts", _BALANCE_CHANGE_SCHEMA, keys=_POSTING_KEY
    )


def posting_steps(spark: SparkSession, store_dir: str) -> StoredTable:
    """Return the table of processed postings, each with its previous posting and alert status."""
    schema = {
        **_BALANCE_CHANGE_SCHEMA,
        "previous_ts": "timestamp_ntz",
        "was_alert": "boolean",
        "txn_month": "date",
    }
    path = f"{store_dir}/posting_steps"
    keys = [*_POSTING_KEY, "txn_month"]
    return StoredTable(spark, path, schema, keys=keys, partition_by=["txn_month"])


def step_months(spark: SparkSession, store_dir: str) -> StoredTable:
    """Return the index of sorted `months` in which each account and currency has steps."""
    schema = {"account_id": "string", "currency": "string", "months": "array<date>"}
    return StoredTable(spark, f"{store_dir}/step_months", schema, keys=BALANCE_KEY)


def stream_balance_drop_alerts(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    least_drop_vnd: int = 100_000_000,
    rates: Rates = REPORT_RATES,
    pace: StreamOptions = AVAILABLE_NOW,
) -> DataFrame:
    """Alert when a transaction reduces a balance by at least half and by at least `least_drop_vnd`.

    Returns the alerts that are still active after all input is processed.
    """
    store_dir = resolve_store_dir(spark, store_dir)
    steps_table = posting_steps(spark, store_dir)
    month_index = step_months(spark, store_dir)
    alerts_table = balance_alerts(spark, store_dir)
    alerts_table.pin_parameters(least_drop_vnd=least_drop_vnd, rates=rates)
    if month_index.next_number() < alerts_table.next_number():
        raise RuntimeError(
            f"{month_index.path} is incomplete, so the stream cannot resume in this store"
        )

    def upsert_alerts(batch_df: DataFrame, batch_no: int) -> None:
        incoming_df = materialize(postings(batch_df, BALANCE_KEY), "arrived")
        spans_df = materialize(_spans(incoming_df, month_index), "spans")
        changes_df = _get_revised_balance_changes(
            incoming_df, _get_adjacent_postings(spans_df, steps_table)
        )
        add_batch(
            steps_table, _with_alert_flags(changes_df, least_drop_vnd, rates), batch_no
        )
        add_batch(month_index, spans_df.where("NOT months <=> stored_months"), batch_no)
        add_batch(
            alerts_table,
            steps_table.added_by(batch_no).where("is_alert OR was_alert"),
            batch_no,
        )

    ledger_stream = open_feeds(spark, data_dir, pace).ledger.dropna(
        subset=["account_id", "txn_ts", "balance"]
    )
    run_foreach_batch(
        ledger_stream.select(*_POSTING_KEY, "balance"),
        upsert_alerts,
        alerts_table,
        pace,
    )
    return alerts_table.read().where("is_alert").drop("is_alert")


def _with_alert_flags(
    changes_df: DataFrame, least_drop_vnd: int, rates: Rates
) -> DataFrame:
    previous_balance = col("previous_balance")
    balance = col("balance")
    drop_vnd = rates.to_vnd(previous_balance - balance)
    is_alert = (
        (previous_balance > 0)
        & (balance * 2 <= previous_balance)
        & (drop_vnd >= least_drop_vnd)
    )
    return changes_df.withColumns(
        {"drop_vnd": drop_vnd, "is_alert": coalesce(is_alert, lit(False))}
    )


def _spans(incoming_df: DataFrame, month_index: StoredTable) -> DataFrame:
    """Return each incoming balance key's time range and its incoming, stored and merged months."""
    spans_df = incoming_df.groupBy(*BALANCE_KEY).agg(
        F.min("txn_ts").alias("since"),
        F.max("txn_ts").alias("until"),
        collect_set(month_start("txn_ts")).alias("arrived_months"),
    )
    stored_df = read_matching_rows(
        month_index, incoming_df, BALANCE_KEY
    ).withColumnRenamed("months", "stored_months")
    existing_months = coalesce(
        "stored_months", array(month_start(expr(_MAX_TIMESTAMP)))
    )
    months = sort_array(array_union(existing_months, "arrived_months"))
    return skew_safe_join(
        spans_df, stored_df, BALANCE_KEY, match_nulls=True
    ).withColumn("months", months)


def _get_revised_balance_changes(
    incoming_df: DataFrame, adjacent_df: DataFrame
) -> DataFrame:
    """Merge incoming postings with adjacent stored ones and return the new or changed steps."""
    combined_df = append(incoming_df.withColumn("ends_step", lit(True)), adjacent_df)
    agg_exprs = (
        F.max(name).alias(name)
        for name in ("balance", "ends_step", "stored", "was_alert")
    )
    postings_df = materialize(
        combined_df.groupBy(*_POSTING_KEY).agg(*agg_exprs), "postings"
    )
    return (
        SlicedWindow(postings_df, BALANCE_KEY, ["txn_ts"])
        .lag(postings_df, struct("txn_ts", "balance"), "previous")
        .withColumns(
            {
                "previous_ts": col("previous.txn_ts"),
                "previous_balance": col("previous.balance"),
                "txn_month": month_start("txn_ts"),
            }
        )
        .where(
            col("ends_step")
            & ~struct(*_BALANCE_CHANGE_COLUMNS).eqNullSafe(col("stored"))
        )
    )


def _get_adjacent_postings(spans_df: DataFrame, steps_table: StoredTable) -> DataFrame:
    """Return the start and end postings of each stored step that an incoming row may fall within.

    The end posting (`ends_step`) carries the existing step in `stored`. The start posting serves
    only as the lag value for the next row. A balance key with no stored steps gets a sentinel row.
    """
    txn_ts = col("txn_ts")
    previous_ts = col("previous_ts")
    month = col("txn_month")
    next_month = get(
        F.filter("stored_months", lambda stored_month: stored_month > month), 0
    )
    lookup_keys_df = (
        spans_df.withColumn("txn_month", explode("arrived_months"))
        .withColumn("txn_month", explode(array(month, next_month)))
        .where(array_contains("stored_months", month))
    )
    candidates_df = read_matching_rows(
        steps_table, lookup_keys_df, [*BALANCE_KEY, "txn_month"]
    )
    overlapping_df = skew_safe_join(
        candidates_df,
        spans_df.select(*BALANCE_KEY, "since", "until"),
        BALANCE_KEY,
        match_nulls=True,
    ).where(
        (txn_ts >= col("since"))
        & (previous_ts.isNull() | (previous_ts <= col("until")))
    )
    ends_step = col("ends_step")
    endpoints_df = overlapping_df.withColumn(
        "ends_step", explode(lit([False, True]))
    ).select(
        *BALANCE_KEY,
        ends_step,
        when(ends_step, txn_ts).otherwise(previous_ts).alias("txn_ts"),
        when(ends_step, col("balance"))
        .otherwise(col("previous_balance"))
        .alias("balance"),
        when(ends_step, struct(*_BALANCE_CHANGE_COLUMNS)).alias("stored"),
        (ends_step & col("is_alert")).alias("was_alert"),
    )

    new_keys_df = spans_df.where(col("stored_months").isNull())
    sentinels_df = new_keys_df.selectExpr(
        *BALANCE_KEY, f"{_MAX_TIMESTAMP} AS txn_ts", "true AS ends_step"
    )
    return append(endpoints_df.where(txn_ts.isNotNull()), sentinels_df)
