"""Point-in-time snapshots of a ledger.

Each ledger row stores the resulting balance, so a snapshot is the latest row per key. Computing it
as the maximum of a struct allows partial aggregation to one row per key before the shuffle, even
for hot accounts, and handles multiple dates in a single pass.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, last_day, lit, struct, when

from depositlens.functions.columns import ColumnLike
from depositlens.functions.dates import (
    Cutoff,
    DateLike,
    NamedDates,
    as_date,
    date_literal,
)
from depositlens.functions.money import or_zero
from depositlens.sources.schemas import LEDGER_MONTH

# Order by timestamp and break ties by the higher balance. Nulls sort lowest.
RECENCY_ORDER = ("txn_ts", "balance")

TIE_BREAK_FIELDS = ("sequence", "low", "high")


def filter_as_of(
    ledger: DataFrame, day: DateLike, cutoff: Cutoff = Cutoff.END_OF_DAY
) -> DataFrame:
    """Return the rows up to the `cutoff` on `day`, excluding those with a null timestamp.

    If the ledger is partitioned by month, later partitions are pruned.
    """
    if LEDGER_MONTH in ledger.columns:
        ledger = ledger.where(col(LEDGER_MONTH) <= date_literal(day))
    return ledger.where(cutoff.admits("txn_ts", day))


def filter_after(ledger: DataFrame, day: DateLike) -> DataFrame:
    """Return the rows after the end of `day`, pruning earlier month partitions if present."""
    if LEDGER_MONTH in ledger.columns:
        ledger = ledger.where(last_day(LEDGER_MONTH) > date_literal(day))
    return ledger.where(~Cutoff.END_OF_DAY.admits("txn_ts", day))


def latest(
    ledger: DataFrame, keys: Sequence[str], order_by: Sequence[str] = RECENCY_ORDER
) -> DataFrame:
    """Return the `order_by` columns of the latest row for each key.

    `order_by` lists `txn_ts` followed by any tie-breakers, such as a sequence number. Rows with a
    null timestamp are ignored, and null keys form their own group.
    """
    latest_row = F.max(struct(*order_by)).alias("newest")
    timestamped_df = ledger.where(col("txn_ts").isNotNull())
    return timestamped_df.groupBy(*keys).agg(latest_row).select(*keys, "newest.*")


def build_snapshot(
    ledger: DataFrame,
    keys: Sequence[str],
    dates: NamedDates,
    cutoff: Cutoff = Cutoff.END_OF_DAY,
    order_by: Sequence[str] = RECENCY_ORDER,
) -> DataFrame:
    """Return one row per key, with a struct column for each named date.

    The struct holds the `order_by` columns of the latest row as of that date, or is null if the
    key has no rows by then.
    """
    latest_rows = (
        _latest_row_as_of(day, cutoff, order_by).alias(name)
        for name, day in dates.items()
    )
    return (
        filter_as_of(ledger, _max_date(dates), cutoff).groupBy(*keys).agg(*latest_rows)
    )


def build_snapshot_at_both_cutoffs(
    ledger: DataFrame, keys: Sequence[str], dates: NamedDates
) -> DataFrame:
    """Return one row per key and date, with the latest row as of `midnight` and `day_end`.

    `period_name` and `report_date` identify the date. The structs are as in `build_snapshot`.
    """
    date_structs = (
        struct(
            lit(name).alias("period_name"),
            date_literal(day).alias("report_date"),
            _latest_row_as_of(day, Cutoff.MIDNIGHT, RECENCY_ORDER).alias("midnight"),
            _latest_row_as_of(day, Cutoff.END_OF_DAY, RECENCY_ORDER).alias("day_end"),
        )
        for name, day in dates.items()
    )
    snapshot_df = (
        filter_as_of(ledger, _max_date(dates))
        .groupBy(*keys)
        .agg(array(*date_structs).alias("dates"))
    )
    return snapshot_df.select(*keys, inline("dates"))


def postings(ledger: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per key and non-null `txn_ts`, with the maximum `balance` at that time."""
    timestamped_df = ledger.where(col("txn_ts").isNotNull())
    return timestamped_df.groupBy(*keys, "txn_ts").agg(
        F.max("balance").alias("balance")
    )


def deduplicate_by_sequence(
    ledger: DataFrame, keys: Sequence[str], sequence_col: str
) -> DataFrame:
    """Deduplicate by key and timestamp, keeping the row with the highest `sequence_col`.

    Use this as the replacement ledger in `BankTables.with_ledger` to make any job break ties by a
    sequence number, such as `txn_id`, instead of by the higher balance.
    """
    dedup_keys = [*keys, "txn_ts"]
    tie_breakers = [sequence_col, "balance"]
    other_cols = [
        name for name in ledger.columns if name not in (*dedup_keys, *tie_breakers)
    ]
    last_row = F.max(struct(*tie_breakers, *other_cols)).alias("last")
    return (
        ledger.groupBy(*dedup_keys)
        .agg(last_row)
        .select(*dedup_keys, "last.*")
        .select(*ledger.columns)
    )


def get_tied_balances(
    ledger: DataFrame, keys: Sequence[str], dates: NamedDates, sequence_col: str
) -> DataFrame:
    """Like `build_snapshot`, but with a struct of `TIE_BREAK_FIELDS` for each date.

    Among the rows tied at the latest timestamp, these are the balance of the row with the highest
    `sequence_col`, the minimum balance and the maximum balance. A null balance is treated as 0,
    but ranks below any other balance when sequence numbers are equal.
    """
    balance = or_zero("balance")

    def build_tie_break_struct(day: DateLike) -> Column:
        def get_latest_balance(*tie_breakers: Column) -> Column:
            return _latest_row_as_of(day, Cutoff.END_OF_DAY, ["txn_ts", *tie_breakers])[
                "balance"
            ]

        return struct(
            get_latest_balance(
                col(sequence_col).alias("sequence"), col("balance")
            ).alias("sequence"),
            (-get_latest_balance((-balance).alias("balance"))).alias("low"),
            get_latest_balance(balance.alias("balance")).alias("high"),
        )

    date_structs = (
        build_tie_break_struct(day).alias(name) for name, day in dates.items()
    )
    return filter_as_of(ledger, _max_date(dates)).groupBy(*keys).agg(*date_structs)


def _latest_row_as_of(
    day: DateLike, cutoff: Cutoff, order_by: Sequence[ColumnLike]
) -> Column:
    return F.max(when(cutoff.admits("txn_ts", day), struct(*order_by)))


def _max_date(dates: NamedDates) -> date:
    return max(map(as_date, dates.values()))
