"""Alerts on balances that stay negative, using keyed state and event-time timers.

A late row can end, split or merge past overdraft episodes, so every posting must be retained and
no watermark may drop one. State is therefore kept in stored tables rather than Spark's state store:

- Postings are partitioned into periods as long as the alert threshold. A batch reads back only the
  periods that its rows fall in.
- Each account and currency has one summary per period. An episode contained in a single period is
  too short to trigger an alert, so episodes can be derived from the summaries alone, and even the
  busiest account has at most one summary per currency and period.
- Each episode that exceeds the threshold, or is still open, has a timer. A timer fires once the
  feed's clock, the maximum event time across all accounts, reaches it. This does not require a new
  row for the timer's own account.

Each table is a function of the postings, so replaying a batch after a restart is idempotent.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, isnull, lag, lit, max_by, when

from depositlens.functions.dates import time_bucket_index
from depositlens.functions.money import AMOUNT_TYPE
from depositlens.operators.joins import skew_safe_join
from depositlens.operators.rows import append
from depositlens.operators.snapshots import latest, postings
from depositlens.plans.book import BALANCE_KEY
from depositlens.sources.schemas import Schema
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

RAISED = "raised"
CORRECTED = "corrected"
WITHDRAWN = "withdrawn"

_TIMESTAMP_TYPE = "timestamp_ntz"
_PERIOD_KEY_SCHEMA: Schema = {
    "account_id": "string",
    "currency": "string",
    "period": "bigint",
}
_EPISODE_KEY_SCHEMA: Schema = {
    "account_id": "string",
    "currency": "string",
    "overdrawn_since": _TIMESTAMP_TYPE,
}
_ALERT_SCHEMA: Schema = {
    **_EPISODE_KEY_SCHEMA,
    "alert_ts": _TIMESTAMP_TYPE,
    "alert_balance": AMOUNT_TYPE,
    "cleared_ts": _TIMESTAMP_TYPE,
}
_POSTING_SCHEMA: Schema = {
    **_PERIOD_KEY_SCHEMA,
    "txn_ts": _TIMESTAMP_TYPE,
    "balance": AMOUNT_TYPE,
}
_SUMMARY_SCHEMA: Schema = {
    **_PERIOD_KEY_SCHEMA,
    "first_clear": _TIMESTAMP_TYPE,
    "negative_since": _TIMESTAMP_TYPE,
    "last": AMOUNT_TYPE,
}


class OverdraftMonitor:
    """Persistent alert state, plus a `notices` table for downstream consumers.

    A notice is written once, with its `batch_no`, whenever an alert is `raised`, `corrected` or
    `withdrawn`. An episode ending after its alert is reported as a correction.
    """

    def __init__(self, spark: SparkSession, store_dir: str, days: int = 30):
        if days < 1:
            raise ValueError("days must be at least 1")

        def open_table(name: str, schema: Schema, **options: list[str]) -> StoredTable:
            return StoredTable(
                spark, f"{store_dir}/overdraft_{name}", schema, **options
            )

        self.wait = timedelta(days)
        self.postings = open_table("postings", _POSTING_SCHEMA, partition_by=["period"])
        self.summaries = open_table(
            "summaries", _SUMMARY_SCHEMA, keys=list(_PERIOD_KEY_SCHEMA)
        )
        self.clock = open_table("clock", {"txn_ts": _TIMESTAMP_TYPE})
        self.timers = open_table(
            "timers",
            {**_ALERT_SCHEMA, "has_fired": "boolean"},
            keys=list(_EPISODE_KEY_SCHEMA),
        )
        self.notices = open_table(
            "notices", {**_ALERT_SCHEMA, "notice": "string", "batch_no": "bigint"}
        )
        self.timers.pin_parameters(days=days)

    def alerts(self) -> DataFrame:
        """Return the alerts that have fired and have not been withdrawn."""
        return self.timers.read().where("has_fired").select(*_ALERT_SCHEMA)

    def take_in(self, batch_df: DataFrame, batch_no: int) -> None:
        """Ingest a batch of ledger rows, recompute its accounts' timers, and fire all due timers."""
        new_postings = postings(batch_df, BALANCE_KEY).withColumn(
            "period", time_bucket_index("txn_ts", self.wait)
        )
        add_batch(self.postings, new_postings, batch_no)
        # The first batch has no history to merge. Later ones may extend periods or duplicate postings.
        stored_postings = deduped_postings = self.postings.added_by(batch_no)
        if batch_no > 0:
            affected_periods = materialize(
                stored_postings.select(*_PERIOD_KEY_SCHEMA).distinct(), "periods"
            )
            stored_postings = read_matching_rows(
                self.postings, affected_periods, list(_PERIOD_KEY_SCHEMA)
            )
            deduped_postings = postings(stored_postings, list(_PERIOD_KEY_SCHEMA))
        period_bounds = materialize(
            _aggregate_period_bounds(deduped_postings), "period-ends"
        )
        add_batch(
            self.summaries, _summarise_periods(period_bounds, stored_postings), batch_no
        )

        max_txn_ts = F.max("txn_ts").alias("txn_ts")
        affected_keys = materialize(
            period_bounds.groupBy(*BALANCE_KEY).agg(max_txn_ts), "pairs"
        )
        self.clock.replace(
            append(self.clock.read(), affected_keys.select("txn_ts")).agg(max_txn_ts),
            batch_no,
        )

        timer_changes = materialize(
            self._revised_timers(affected_keys.select(*BALANCE_KEY)), "timers"
        )
        # Write the timers last: until they are committed, a replay computes the same changes.
        add_batch(
            self.notices,
            _build_notices(timer_changes).withColumn("batch_no", lit(batch_no)),
            batch_no,
        )
        add_batch(
            self.timers, timer_changes.select(*_EPISODE_KEY_SCHEMA, "new.*"), batch_no
        )

    def _revised_timers(self, affected_keys: DataFrame) -> DataFrame:
        """Recompute timers for the affected keys and return the `diff_by_key` of all timers."""
        episodes = _find_overdue_episodes(
            read_matching_rows(self.summaries, affected_keys, BALANCE_KEY), self.wait
        )
        episodes = self._with_alert_balance(materialize(episodes, "spells"))
        current_timers = self.timers.read().dropna(subset="has_fired")
        unaffected_timers = skew_safe_join(
            current_timers, affected_keys, BALANCE_KEY, "left_anti", match_nulls=True
        )
        is_due = col("alert_ts") <= self.clock.read().scalar()
        new_timers = append(episodes, unaffected_timers).select(
            *_ALERT_SCHEMA, is_due.alias("has_fired")
        )
        return diff_by_key(new_timers, current_timers, list(_EPISODE_KEY_SCHEMA))

    def _with_alert_balance(self, episodes: DataFrame) -> DataFrame:
        """Add `alert_balance`, the balance as of each episode's `alert_ts`.

        An alert falls in the period after the episode's start, so only that period is read. The
        episode lasts beyond its alert, so all of its postings until then are negative.
        """
        join_keys = list(_PERIOD_KEY_SCHEMA)
        episodes = episodes.withColumn("period", col("period") + 1)
        candidates = read_matching_rows(self.postings, episodes, join_keys).where(
            "balance < 0"
        )
        candidates = skew_safe_join(
            candidates,
            episodes.select(*join_keys, "alert_ts"),
            join_keys,
            match_nulls=True,
        )
        latest_at_alert = latest(candidates.where("txn_ts <= alert_ts"), join_keys)
        joined = skew_safe_join(episodes, latest_at_alert, join_keys, match_nulls=True)
        return joined.withColumn("alert_balance", coalesce("balance", "last"))


def _aggregate_period_bounds(deduped_postings: DataFrame) -> DataFrame:
    """Return each period's first and last non-negative times, and its `last` balance and `txn_ts`."""
    txn_ts = col("txn_ts")
    non_negative_ts = when(col("balance") >= 0, txn_ts)
    return deduped_postings.groupBy(*_PERIOD_KEY_SCHEMA).agg(
        F.min(non_negative_ts).alias("first_clear"),
        F.max(non_negative_ts).alias("last_clear"),
        max_by("balance", txn_ts).alias("last"),
        F.max(txn_ts).alias("txn_ts"),
    )


def _summarise_periods(
    period_bounds: DataFrame, stored_postings: DataFrame
) -> DataFrame:
    """Return each period's `first_clear` time, `last` balance and `negative_since` time.

    Every row after `last_clear` is negative, so `stored_postings` need not be deduplicated.
    """
    period_bounds = period_bounds.drop("txn_ts")
    negative_postings = stored_postings.where("balance < 0")
    overdrawn_periods = period_bounds.where("last < 0")
    overdrawn_summaries = (
        skew_safe_join(
            negative_postings,
            overdrawn_periods,
            list(_PERIOD_KEY_SCHEMA),
            "inner",
            match_nulls=True,
        )
        .where("last_clear IS NULL OR txn_ts > last_clear")
        .groupBy(*_PERIOD_KEY_SCHEMA, "first_clear", "last")
        .agg(F.min("txn_ts").alias("negative_since"))
    )
    return append(overdrawn_summaries, period_bounds.where("last >= 0"))


def _find_overdue_episodes(summaries: DataFrame, threshold: timedelta) -> DataFrame:
    """Return the episodes not cleared within `threshold`, each with its first period's summary."""
    key_window = Window.partitionBy(*BALANCE_KEY)
    opens_negative = (
        lag("negative_since").over(key_window.orderBy("period")).isNotNull()
    )
    is_continuation = opens_negative & isnull("first_clear")
    later_periods_window = key_window.orderBy(desc("period")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    episode_start = when(~is_continuation, col("negative_since"))
    return (
        summaries.withColumn("overdrawn_since", episode_start)
        .withColumn("alert_ts", col("overdrawn_since") + lit(threshold))
        .withColumn("cleared_ts", F.min("first_clear").over(later_periods_window))
        .where(
            "overdrawn_since IS NOT NULL AND (cleared_ts IS NULL OR cleared_ts > alert_ts)"
        )
    )


def _build_notices(timer_changes: DataFrame) -> DataFrame:
    is_alert, was_alert = (
        col(f"{side}.has_fired").eqNullSafe(True) for side in ("new", "old")
    )
    notice = when(~was_alert, RAISED).when(is_alert, CORRECTED).otherwise(WITHDRAWN)
    alert = when(is_alert, col("new")).otherwise(col("old"))
    alert_changes = timer_changes.where(is_alert | was_alert).withColumns(
        {"alert": alert, "notice": notice}
    )
    return alert_changes.select(*_EPISODE_KEY_SCHEMA, "alert.*", "notice")


def stream_overdraft_alerts(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    days: int = 30,
    pace: StreamOptions = AVAILABLE_NOW,
) -> DataFrame:
    """Alert once when a balance has stayed negative for `days` days, even if the account is idle.

    An episode runs from `overdrawn_since` to `cleared_ts`, the next non-negative balance. It raises
    an alert if it lasts beyond `alert_ts`, which is `days` times 24 hours after its start, and the
    feed has reached that time. `alert_balance` is the balance at that time. Late rows correct or
    withdraw alerts. Returns the alerts in effect after all rows have been processed.
    """
    monitor = OverdraftMonitor(spark, resolve_store_dir(spark, store_dir), days)
    ledger_stream = open_feeds(spark, data_dir, pace).ledger.dropna(
        subset=["account_id", "txn_ts", "balance"]
    )
    run_foreach_batch(
        ledger_stream.select(*BALANCE_KEY, "txn_ts", "balance"),
        monitor.take_in,
        monitor.timers,
        pace,
    )
    return monitor.alerts()
