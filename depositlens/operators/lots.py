"""First-in, first-out (FIFO) lot accounting over a ledger of balances.

Each balance increase is an inflow and each decrease an outflow. Under FIFO, the latest balance
consists of the most recent inflows, so there is no need to simulate a queue. A reverse cumulative
sum of inflows gives the remainder of each lot, and a sliced window computes it for any key size.

Matching outflows to inflows needs no queue either. Each inflow is an interval on the key's
cumulative inflow total, and each outflow is an interval on its cumulative outflow total. An outflow
consumes the inflows whose intervals overlap its own.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    greatest,
    last,
    least,
    lit,
    sequence,
    struct,
    when,
)

from depositlens.functions.money import to_money, or_zero, wide
from depositlens.operators.joins import skew_safe_join
from depositlens.operators.rows import append
from depositlens.operators.snapshots import latest, postings
from depositlens.operators.windows import SlicedWindow
from depositlens.sources.scratch import materialize


def compute_remaining_lots(ledger: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the `txn_ts`, `received_amount` and `remaining_amount` of each open lot.

    Each key starts at zero, and negative or null balances count as zero. Null keys form a group.
    A key's remaining amounts sum to its latest balance if that is positive.
    """
    window = SlicedWindow(ledger, keys, ["txn_ts"])
    received = col("change")
    inflows = _with_balance_changes(ledger, window).where(received > 0)
    summed = window.running_sum(inflows, received, "with_newer", descending=True)
    latest_balances = (
        latest(ledger, keys)
        .where("balance > 0")
        .select(*keys, col("balance").alias("last"))
    )
    residual_balance = col("last") - (col("with_newer") - received)
    return (
        skew_safe_join(summed, latest_balances, keys, "inner", match_nulls=True)
        .where(residual_balance > 0)
        .select(
            *keys,
            "txn_ts",
            to_money(received).alias("received_amount"),
            to_money(least(received, residual_balance)).alias("remaining_amount"),
        )
    )


def match_fifo_lots(ledger: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the `amount` of each inflow (`received_ts`) consumed by each outflow (`spent_ts`).

    Balances are treated as in `compute_remaining_lots`, and unspent remainders have a null
    `spent_ts`. A key produces no more rows than it has postings, and hot keys are matched in slices.
    """
    intervals = _build_cumulative_intervals(ledger, keys)
    window = SlicedWindow(intervals, keys, ["start"])
    is_outflow = col("is_fall")
    totals = or_zero(F.max(when(is_outflow, col("end")))).alias("start"), F.max(
        "end"
    ).alias("end")
    unspent = (
        intervals.groupBy(*keys)
        .agg(*totals, lit(True).alias("is_fall"))
        .where("start < end")
    )

    # At most one inflow and one outflow cross a slice boundary, so a slice gets at most two copies.
    sliced = window.with_slice(append(intervals, unspent)).withColumnRenamed(
        "_slice", "home"
    )
    replicated = window.with_slice(sliced, "end")
    replicated = replicated.withColumn("_slice", explode(sequence("home", "_slice")))

    # Forward-fill the latest inflow and outflow, so each overlap is found at the later start.
    slice_window = Window.partitionBy(*keys, "_slice").orderBy("start", "is_fall")
    running_frame = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    interval = struct("txn_ts", "end")
    inflow = col("rise")
    outflow = col("fall")
    latest_intervals = {
        name: last(when(condition, interval), ignorenulls=True).over(running_frame)
        for name, condition in (("rise", ~is_outflow), ("fall", is_outflow))
    }
    return (
        replicated.withColumns(latest_intervals)
        .where("home = _slice AND rise.end > start AND fall.end > start")
        .select(
            *keys,
            inflow["txn_ts"].alias("received_ts"),
            outflow["txn_ts"].alias("spent_ts"),
            to_money(least(inflow["end"], outflow["end"]) - col("start")).alias(
                "amount"
            ),
        )
    )


def _with_balance_changes(ledger: DataFrame, window: SlicedWindow) -> DataFrame:
    """Return sliced postings with `balance` floored at 0 and its `change` from the previous row."""
    floored = postings(ledger, window.keys).withColumn(
        "balance", greatest("balance", lit(0))
    )
    with_previous = window.lag(window.sliced(floored), "balance", "previous")
    return with_previous.withColumn("change", col("balance") - or_zero("previous"))


def _build_cumulative_intervals(ledger: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the cumulative `start` and `end` amounts of each inflow and outflow within its key."""
    window = SlicedWindow(ledger, keys, ["txn_ts"])
    change = col("change")
    flows = _with_balance_changes(ledger, window).where(change != 0)
    summed = window.running_sum(flows, greatest(-change, lit(0)), "spent")
    # Cumulative inflow equals cumulative outflow plus the current balance.
    end = col("spent") + when(change > 0, col("balance")).otherwise(0)
    bounds = wide(end - F.abs(change)).alias("start"), wide(end).alias("end")
    return materialize(
        summed.select(*keys, "txn_ts", (change < 0).alias("is_fall"), *bounds), "lots"
    )
