"""Time series over many report dates, at a cost that does not grow with the number of dates.

Rows are bucketed into calendar slots and aggregated to one row per key and slot. The deltas in
each slot are then summed, and a running sum over the calendar reconstructs the totals. Every window
here runs over these pre-aggregated rows, so a window partition holds at most one row per report
date regardless of how many input rows its key had.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lag, lead, lit, sequence

from depositlens.functions.calendars import Calendar
from depositlens.functions.columns import ColumnLike, as_column
from depositlens.functions.dates import is_ever_active
from depositlens.functions.money import or_zero
from depositlens.operators.joins import join_aggregates_or_zero
from depositlens.operators.rows import explode_variants
from depositlens.operators.snapshots import latest, filter_as_of


def slot_window(keys: Sequence[str]) -> WindowSpec:
    """Return a window partitioned by `keys` and ordered by `slot`, oldest first."""
    return Window.partitionBy(*keys).orderBy("slot")


def cumulative_slot_window(keys: Sequence[str]) -> WindowSpec:
    """Return a cumulative window per key that includes all rows of the current slot."""
    return slot_window(keys).rangeBetween(Window.unboundedPreceding, Window.currentRow)


def level_delta(value: ColumnLike, keys: Sequence[str]) -> Column:
    """Return the change in `value` since the key's previous slot, treating null or missing as 0."""
    return or_zero(value) - or_zero(lag(value).over(slot_window(keys)))


def presence_delta(net_opened: ColumnLike, keys: Sequence[str]) -> Column:
    """Return 1 where a key's open interval count turns positive, -1 where it falls to 0, else 0."""
    open_count = F.sum(net_opened).over(cumulative_slot_window(keys))
    return (open_count > 0).cast("int") - (open_count > as_column(net_opened)).cast(
        "int"
    )


def get_latest_balance_per_slot(
    ledger: DataFrame, keys: Sequence[str], calendar: Calendar
) -> DataFrame:
    """Return the latest `txn_ts` and `balance` for each key and non-empty `slot`."""
    slotted_df = filter_as_of(ledger, calendar.last).withColumn(
        "slot", calendar.slot_of("txn_ts")
    )
    return latest(slotted_df, [*keys, "slot"])


def with_slot_count(
    df: DataFrame, keys: Sequence[str], calendar: Calendar
) -> DataFrame:
    """Add `slot_count`, the number of report dates until the key's next row or the calendar end."""
    next_slot = lead("slot", default=len(calendar)).over(slot_window(keys))
    return df.withColumn("slot_count", next_slot - col("slot"))


def forward_fill_slots(
    df: DataFrame, keys: Sequence[str], calendar: Calendar
) -> DataFrame:
    """Forward-fill each row into every `slot` before the key's next row."""
    slot_range = sequence("slot", col("slot") + col("slot_count") - 1)
    spans_df = with_slot_count(df, keys, calendar)
    return spans_df.withColumn("slot", explode(slot_range)).drop("slot_count")


def build_balance_spans(
    ledger: DataFrame, keys: Sequence[str], calendar: Calendar
) -> DataFrame:
    """Return the latest balance per key and slot, with the `slot_count` of dates it applies to."""
    return with_slot_count(
        get_latest_balance_per_slot(ledger, keys, calendar), keys, calendar
    )


def build_balance_series(
    ledger: DataFrame, keys: Sequence[str], calendar: Calendar
) -> DataFrame:
    """Return each key's latest `txn_ts` and `balance` for every `slot` from its first row on."""
    return forward_fill_slots(
        get_latest_balance_per_slot(ledger, keys, calendar), keys, calendar
    )


def explode_interval_boundaries(
    intervals_df: DataFrame,
    calendar: Calendar,
    start_col: str = "start_date",
    end_col: str = "maturity_date",
) -> DataFrame:
    """Explode each interval into two rows: `sign` 1 in its start `slot` and -1 in its end `slot`.

    Intervals that are never active are dropped.
    """
    boundaries = explode_variants(
        {"slot": calendar.slot_of(start_col), "sign": lit(1)},
        {"slot": calendar.slot_of(end_col), "sign": lit(-1)},
    )
    return intervals_df.where(is_ever_active(start_col, end_col)).select(
        "*", boundaries
    )


def compute_running_totals(
    groups_df: DataFrame,
    deltas_df: DataFrame,
    keys: Sequence[str],
    calendar: Calendar,
    measures: Mapping[str, Column],
) -> DataFrame:
    """Return one row per group and `slot`, with the running sum of each measure of its deltas.

    `groups_df` must be unique on `keys`.
    """
    grid_df = groups_df.withColumn("slot", explode(calendar.slots()))
    filled_df = join_aggregates_or_zero(grid_df, deltas_df, [*keys, "slot"], measures)
    return filled_df.withColumns(
        {name: F.sum(name).over(cumulative_slot_window(keys)) for name in measures}
    )


def compute_global_running_totals(
    deltas_df: DataFrame, calendar: Calendar, measures: Mapping[str, Column]
) -> DataFrame:
    """Return one row per `slot`, with the running sum of each measure over all deltas."""
    single_row_df = deltas_df.sparkSession.range(1, numPartitions=1).drop("id")
    return compute_running_totals(single_row_df, deltas_df, [], calendar, measures)
