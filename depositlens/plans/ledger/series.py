"""Daily and monthly demand balance time series, forward-filled over periods with no activity."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, least, lit, struct, when

from depositlens.defaults import CLOSING_DATE, HISTORY_END, HISTORY_START, OPENING_DATE
from depositlens.functions.calendars import DailyCalendar, MonthEndCalendar
from depositlens.functions.dates import DateLike, period
from depositlens.functions.money import (
    REPORT_RATES,
    Rates,
    or_zero,
    safe_divide,
    sum_money,
    wide,
)
from depositlens.operators.rows import explode_variants
from depositlens.operators.snapshots import RECENCY_ORDER, latest, filter_as_of
from depositlens.operators.timelines import (
    build_balance_spans,
    get_latest_balance_per_slot,
    level_delta,
    compute_global_running_totals,
    cumulative_slot_window,
)
from depositlens.plans.book import BALANCE_KEY, sum_domestic_and_foreign
from depositlens.sources.tables import Source, open_tables


def daily_demand_totals(
    spark: SparkSession,
    data_dir: Source,
    start_date: DateLike = HISTORY_START,
    end_date: DateLike = HISTORY_END,
    rates: Rates = REPORT_RATES,
) -> DataFrame:
    """Return section I totals and the number of positive balances for each calendar day."""
    days = DailyCalendar(start_date, end_date)
    deltas = get_latest_balance_per_slot(
        open_tables(spark, data_dir).ledger, BALANCE_KEY, days
    ).withColumns(
        {
            "change": level_delta("balance", BALANCE_KEY),
            "funded": level_delta((col("balance") > 0).cast("int"), BALANCE_KEY),
        }
    )
    measures = sum_domestic_and_foreign("change", rates) | {
        "funded_count": F.sum("funded")
    }
    running_totals = compute_global_running_totals(deltas, days, measures)
    return running_totals.select(days.date_of().alias("report_date"), *measures)


def average_daily_balance(
    spark: SparkSession,
    data_dir: Source,
    opening: DateLike = OPENING_DATE,
    closing: DateLike = CLOSING_DATE,
) -> DataFrame:
    """Compute the average, minimum and maximum end-of-day balance per account and currency.

    The period excludes the earlier report date and includes the later one. The balance is treated
    as 0 before the account's first row and while its latest balance is null.
    """
    start_date, end_date = sorted(period(opening, closing).values())
    days = DailyCalendar(start_date + timedelta(days=1), end_date)
    balance = or_zero("balance")
    span_days = col("slot_count")
    initial_zero_balance = when(F.min("slot") > 0, 0)
    return (
        build_balance_spans(open_tables(spark, data_dir).ledger, BALANCE_KEY, days)
        .groupBy(*BALANCE_KEY)
        .agg(
            safe_divide(F.sum(balance * span_days), lit(len(days))).alias(
                "average_balance"
            ),
            least(F.min(balance), initial_zero_balance).alias("lowest_balance"),
            greatest(F.max(balance), initial_zero_balance).alias("highest_balance"),
            F.sum(when(balance < 0, span_days).otherwise(0))
            .cast("int")
            .alias("overdrawn_days"),
        )
    )


def late_posting_restatement(
    spark: SparkSession,
    data_dir: Source,
    start_date: DateLike = HISTORY_START,
    end_date: DateLike = HISTORY_END,
    rates: Rates = REPORT_RATES,
) -> DataFrame:
    """Measure the effect of late-arriving ledger rows on reported month-end demand deposits.

    The originally reported figure includes only rows loaded at or before 00:00 on the following
    day. The restated figure includes rows regardless of load time.
    """
    months = MonthEndCalendar(start_date, end_date)
    reported = col("reported")
    restated = col("restated")
    deltas = _build_reported_and_restated_balances(
        open_tables(spark, data_dir).ledger, months
    ).withColumns(
        {
            "reported": level_delta(reported, BALANCE_KEY),
            "restated": level_delta(restated, BALANCE_KEY),
            "changed": level_delta((reported != restated).cast("int"), BALANCE_KEY),
        }
    )
    measures = {
        "first_vnd": sum_money(rates.to_vnd(reported)),
        "restated_vnd": sum_money(rates.to_vnd(restated)),
        "changed_count": F.sum("changed"),
    }
    return compute_global_running_totals(deltas, months, measures).select(
        months.date_of().alias("month_end"),
        "first_vnd",
        "restated_vnd",
        wide(col("restated_vnd") - col("first_vnd")).alias("difference_vnd"),
        "changed_count",
    )


def _build_reported_and_restated_balances(
    ledger: DataFrame, months: MonthEndCalendar
) -> DataFrame:
    """Return each key's `reported` and `restated` balance for every `slot` where either can change."""
    event_slot = months.slot_of("txn_ts")
    load_slot = months.slot_of(col("loaded_ts") - expr("INTERVAL 1 MICROSECOND"))
    ledger_with_slots = filter_as_of(ledger, months.last).withColumns(
        {"happened": event_slot, "known": greatest(event_slot, load_slot)}
    )
    slot_variants = explode_variants(
        {"slot": col("happened"), "is_loaded": lit(False)},
        {"slot": col("known"), "is_loaded": lit(True)},
    )
    row = struct(*RECENCY_ORDER)
    visible_rows = {"reported": when(col("is_loaded"), row), "restated": row}
    return (
        latest(ledger_with_slots, [*BALANCE_KEY, "happened", "known"])
        .select(*BALANCE_KEY, *RECENCY_ORDER, slot_variants)
        .withColumns(
            {
                name: or_zero(
                    F.max(r).over(cumulative_slot_window(BALANCE_KEY))["balance"]
                )
                for name, r in visible_rows.items()
            }
        )
    )
