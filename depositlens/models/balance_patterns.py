"""Anomaly detection for report-date balances, based on each account's history."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asinh,
    avg,
    col,
    count_if,
    explode,
    greatest,
    least,
    lit,
    percentile,
    row_number,
    sqrt,
    when,
)

from depositlens.defaults import CLOSING_DATE, OPENING_DATE
from depositlens.functions.calendars import DailyCalendar
from depositlens.functions.dates import DateLike, period
from depositlens.functions.money import REPORT_RATES, Rates, or_zero, wide
from depositlens.operators.timelines import (
    get_latest_balance_per_slot,
    slot_window,
    with_slot_count,
)
from depositlens.plans.book import BALANCE_KEY
from depositlens.sources.scratch import materialize
from depositlens.sources.tables import Source, open_tables

# Lower bound on an account's scale, so that trivial amounts never get a high score.
_MIN_SCALE_VND = 1e6
# The interquartile range of a normal distribution, in standard deviations.
_IQR_TO_STDDEV_RATIO = 1.349
# Weight of the portfolio variance prior, as an equivalent number of balance changes.
_PRIOR_CHANGE_COUNT = 4
_MIN_STDDEV = 0.05
_WINDOW_DRESSING_THRESHOLD = 3


def unusual_balance_scores(
    spark: SparkSession,
    data_dir: Source,
    opening: DateLike = OPENING_DATE,
    closing: DateLike = CLOSING_DATE,
    days_before: int = 180,
    days_after: int = 7,
    rates: Rates = REPORT_RATES,
) -> DataFrame:
    """Score how far each report-date balance deviates from the account's baseline.

    The baseline is the median end-of-day balance over `days_before` days, and the standard
    deviation is estimated from the interquartile range, so both are robust to short spikes. For
    low-activity accounts the variance is shrunk towards the portfolio average. `score` is a robust
    z-score, negative below the baseline. `is_parked` flags likely window dressing: a high score
    where at least half of the excess is withdrawn within `days_after` days.

    An account's balance is treated as 0 before its first ledger row, so every balance is scored
    and window dressing in new accounts is detected. `history_days` counts the days since that row.
    """
    dates = sorted(set(period(opening, closing).values()))
    q1, median, q3 = (col("quartiles")[index] for index in range(3))
    balance = col("balance")

    def asinh_scale(amount: Column) -> Column:
        """Rescale an amount: roughly linear up to the account's median, logarithmic above it."""
        scale = greatest(F.abs(rates.to_vnd(median)), lit(_MIN_SCALE_VND))
        return asinh(rates.to_vnd(amount) / scale)

    profiles = _build_balance_profiles(
        open_tables(spark, data_dir).ledger, dates, days_before, days_after
    )
    variance = ((asinh_scale(q3) - asinh_scale(q1)) / _IQR_TO_STDDEV_RATIO) ** 2
    profiles = materialize(
        profiles.withColumn("variance", variance), "balance-profiles"
    )

    scored = profiles.select(
        "report_date",
        *BALANCE_KEY,
        "history_days",
        wide(median).alias("usual_balance"),
        balance,
        "lowest_after",
        wide(rates.to_vnd(balance - wide(median))).alias("excess_vnd"),
        (
            (asinh_scale(balance) - asinh_scale(median)) / _smoothed_stddev(profiles)
        ).alias("score"),
    )
    is_reversed = col("lowest_after") * 2 <= balance + col("usual_balance")
    return scored.withColumn(
        "is_parked", (col("score") >= _WINDOW_DRESSING_THRESHOLD) & is_reversed
    )


def _smoothed_stddev(profiles: DataFrame) -> Column:
    """Return each account's standard deviation, shrunk towards the portfolio's if data is sparse."""
    num_changes = col("moves")
    prior_variance = (
        profiles.where(num_changes >= _PRIOR_CHANGE_COUNT)
        .select(avg("variance"))
        .scalar()
    )
    weighted_sum = num_changes * col("variance") + _PRIOR_CHANGE_COUNT * or_zero(
        prior_variance
    )
    return greatest(
        sqrt(weighted_sum / (num_changes + _PRIOR_CHANGE_COUNT)), lit(_MIN_STDDEV)
    )


def _build_balance_profiles(
    ledger: DataFrame, dates: list[date], days_before: int, days_after: int
) -> DataFrame:
    """Summarise daily balances per account and currency before, on and after each report date.

    `dates` must be sorted.
    """
    calendar = DailyCalendar(
        dates[0] - timedelta(days_before), dates[-1] + timedelta(days_after)
    )
    report_slot = col("report_slot")
    balance = or_zero("balance")
    is_open = col("is_open")

    def overlap_days(first: int, last: int) -> Column:
        """Count an interval's days that fall `first` to `last` days after the report date."""
        end = least(col("slot") + col("slot_count"), report_slot + last + 1)
        return greatest(end - greatest("slot", report_slot + first), lit(0))

    lookback_days = overlap_days(-days_before, -1)
    return (
        with_slot_count(
            _prepend_initial_step(
                get_latest_balance_per_slot(ledger, BALANCE_KEY, calendar)
            ),
            BALANCE_KEY,
            calendar,
        )
        .withColumn(
            "report_slot", explode(lit([(day - calendar.first).days for day in dates]))
        )
        .where(overlap_days(-days_before, days_after) > 0)
        .groupBy(*BALANCE_KEY, calendar.date_of(report_slot).alias("report_date"))
        .agg(
            F.sum(lookback_days * is_open.cast("int"))
            .cast("int")
            .alias("history_days"),
            (count_if(lookback_days > 0) - 1).alias("moves"),
            percentile(balance.cast("double"), [0.25, 0.5, 0.75], lookback_days).alias(
                "quartiles"
            ),
            F.max(when(is_open & (overlap_days(0, 0) > 0), balance)).alias("balance"),
            F.min(when(overlap_days(1, days_after) > 0, balance)).alias("lowest_after"),
        )
        .where(col("balance").isNotNull())
    )


def _prepend_initial_step(steps: DataFrame) -> DataFrame:
    """Prepend a row with a null balance and `is_open` false for each account and currency."""
    is_first = row_number().over(slot_window(BALANCE_KEY)) == 1
    open_flags = when(is_first, lit([False, True])).otherwise(lit([True]))
    is_open = col("is_open")
    return (
        steps.withColumn("stages", open_flags)
        .withColumn("is_open", explode("stages"))
        .withColumn("slot", when(is_open, col("slot")).otherwise(-1))
        .withColumn("balance", when(is_open, col("balance")))
    )
