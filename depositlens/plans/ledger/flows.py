"""Demand deposit flows and holding periods, derived from changes between consecutive balances.

Rows with the same account, currency and timestamp are deduplicated into one posting, keeping the
highest balance. Amounts stay in their original currency.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    datediff,
    desc,
    lit,
    product,
    struct,
    to_date,
    when,
)

from depositlens.defaults import CLOSING_DATE
from depositlens.functions.dates import DateLike, date_literal
from depositlens.functions.money import or_zero, sum_money, wide
from depositlens.operators.frames import with_rolling_sums
from depositlens.operators.lots import match_fifo_lots, compute_remaining_lots
from depositlens.operators.pairing import MIN_SLICE_ROWS, match_in_band
from depositlens.operators.rows import append
from depositlens.operators.snapshots import postings, filter_as_of
from depositlens.operators.windows import SlicedWindow
from depositlens.plans.book import BALANCE_KEY
from depositlens.sources.scratch import materialize
from depositlens.sources.tables import Source, open_tables


def with_previous_balance(ledger: DataFrame) -> DataFrame:
    """Add the `previous` balance to each posting with a non-null account, timestamp and balance."""
    valid_rows = ledger.dropna(subset=["account_id", "txn_ts", "balance"])
    return SlicedWindow(valid_rows, BALANCE_KEY, ["txn_ts"]).lag(
        postings(valid_rows, BALANCE_KEY), "balance", "previous"
    )


def worst_rolling_outflow(
    spark: SparkSession, data_dir: Source, days: int = 30
) -> DataFrame:
    """Return the largest outflow per account and currency over a rolling window of `days` days.

    Each balance decrease ends a window covering the preceding `days` * 24 hours, start exclusive.
    Inflows are not netted against outflows. `window_end` and `fall_count` describe the earliest
    window with the `worst_outflow`. Keys with no outflows get zeros and a null `window_end`.
    """
    deltas = with_previous_balance(open_tables(spark, data_dir).ledger)
    deltas = deltas.select(
        *BALANCE_KEY, "txn_ts", (col("previous") - col("balance")).alias("fall")
    )
    # Keep first postings (null `fall`) so that accounts with no outflows still appear in the result.
    deltas = materialize(deltas.where("fall > 0 OR fall IS NULL"), "falls")
    measures = {"outflow": col("fall"), "falls": lit(1)}
    rolling_sums = with_rolling_sums(
        deltas.where("fall > 0"), BALANCE_KEY, "txn_ts", timedelta(days), measures
    )

    outflow = col("outflow")
    worst_window = F.min(
        when(outflow > 0, struct(-outflow, "txn_ts", "outflow", "falls"))
    )
    return (
        append(rolling_sums, deltas.where("fall IS NULL"))
        .groupBy(*BALANCE_KEY)
        .agg(
            wide(or_zero(worst_window["outflow"])).alias("worst_outflow"),
            worst_window["txn_ts"].alias("window_end"),
            or_zero(worst_window["falls"]).alias("fall_count"),
        )
    )


def balance_age_lots(
    spark: SparkSession, data_dir: Source, as_of: DateLike = CLOSING_DATE
) -> DataFrame:
    """Split each demand balance into FIFO lots by the time the funds were received.

    Each increase in a positive balance opens a lot. The lots still open at the end of `as_of` sum
    to the balance at that time. `age_days` is in calendar days; older lots indicate stable funding.
    """
    lots = compute_remaining_lots(
        filter_as_of(open_tables(spark, data_dir).ledger, as_of), BALANCE_KEY
    )
    return lots.select(
        *BALANCE_KEY,
        col("txn_ts").alias("received_ts"),
        datediff(date_literal(as_of), to_date("txn_ts")).alias("age_days"),
        "received_amount",
        "remaining_amount",
    )


def money_holding_periods(
    spark: SparkSession, data_dir: Source, as_of: DateLike = CLOSING_DATE
) -> DataFrame:
    """Compute holding periods by matching outflows to inflows in FIFO order.

    Each row is the `amount` of one inflow consumed by one outflow after `days_held` calendar days.
    Funds remaining at the end of `as_of` have a null `spent_ts` and are aged up to that date; those
    rows correspond to the lots returned by `balance_age_lots`.
    """
    allocations = match_fifo_lots(
        filter_as_of(open_tables(spark, data_dir).ledger, as_of), BALANCE_KEY
    )
    end_date = coalesce(to_date("spent_ts"), date_literal(as_of))
    days_held = datediff(end_date, to_date("received_ts")).alias("days_held")
    return allocations.select(
        *BALANCE_KEY, "received_ts", "spent_ts", days_held, "amount"
    )


def money_survival_curve(
    spark: SparkSession, data_dir: Source, as_of: DateLike = CLOSING_DATE
) -> DataFrame:
    """Estimate the percentage of inflows retained beyond each holding period, per currency.

    Demand deposits have no maturity, so this provides a run-off profile for liquidity planning.
    `reached` is the amount at risk at age `days_held`, and `spent` is the amount withdrawn at that
    age. `staying_pct` is the Kaplan-Meier estimate, with funds remaining at `as_of` treated as
    right-censored. An account's first balance counts as received when it was posted.
    """
    amounts_by_age = (
        money_holding_periods(spark, data_dir, as_of)
        .groupBy("currency", "days_held")
        .agg(
            F.sum("amount").alias("amount"),
            sum_money("amount", col("spent_ts").isNotNull()).alias("spent"),
        )
    )
    # Window partitions stay small: at most one row per day in the ledger's date range.
    currency_window = Window.partitionBy("currency")
    amount_at_risk = wide(
        F.sum("amount").over(currency_window.orderBy(desc("days_held")))
    )
    retention_rate = 1 - col("spent").cast("double") / col("reached").cast("double")
    survival_pct = 100 * product(retention_rate).over(
        currency_window.orderBy("days_held")
    )
    return amounts_by_age.withColumn("reached", amount_at_risk).select(
        "currency", "days_held", "reached", "spent", survival_pct.alias("staying_pct")
    )


def internal_transfer_matching(
    spark: SparkSession,
    data_dir: Source,
    hours: int = 168,
    min_slice_rows: int = MIN_SLICE_ROWS,
) -> DataFrame:
    """Identify likely transfers by matching each outflow to an equal inflow in another account.

    A candidate inflow has the same currency and amount and occurs up to `hours` later. The balance
    before a first posting is treated as 0. Outflows are matched greedily, ordered by time and then
    account, each to the earliest unmatched inflow. A null `to_account_id` means the funds probably
    left the bank.
    """
    ledger = open_tables(spark, data_dir).ledger.dropna(subset="currency")
    delta = col("balance") - or_zero("previous")
    entries = (
        with_previous_balance(ledger)
        .where(delta != 0)
        .select(
            "currency",
            F.abs(delta).alias("amount"),
            col("account_id").alias("party"),
            col("txn_ts").alias("time"),
            (delta > 0).alias("is_offer"),
        )
    )
    outflows = match_in_band(
        entries, ["currency", "amount"], timedelta(hours=hours), min_slice_rows
    )
    return outflows.select(
        col("party").alias("account_id"),
        "currency",
        col("time").alias("txn_ts"),
        wide("amount").alias("amount"),
        col("to_party").alias("to_account_id"),
        col("to_time").alias("to_txn_ts"),
    )
