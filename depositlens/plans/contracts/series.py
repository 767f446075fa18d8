"""Contract time series. Each contract is modelled as two events, regardless of its duration."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lag, when

from depositlens.defaults import HISTORY_END, HISTORY_START
from depositlens.functions.calendars import DailyCalendar, MonthEndCalendar
from depositlens.functions.columns import named
from depositlens.functions.dates import DateLike, month_end, month_start
from depositlens.functions.money import REPORT_RATES, Rates, percent, sum_money, wide
from depositlens.operators.timelines import (
    level_delta,
    presence_delta,
    explode_interval_boundaries,
    compute_running_totals,
    slot_window,
    forward_fill_slots,
    cumulative_slot_window,
)
from depositlens.plans.book import (
    build_contract_products,
    contracts,
    sum_domestic_and_foreign,
)
from depositlens.sources.tables import Source, open_tables


def daily_contract_totals(
    spark: SparkSession,
    data_dir: Source,
    first: DateLike = HISTORY_START,
    last: DateLike = HISTORY_END,
    rates: Rates = REPORT_RATES,
) -> DataFrame:
    """Compute section II for every calendar day, with exact contract and depositor counts."""
    calendar = DailyCalendar(first, last)
    depositor_key = ["product", "customer_id"]
    amounts = sum_domestic_and_foreign(col("amount") * col("sign"), rates)
    depositor_delta = when(
        col("customer_id").isNotNull(), presence_delta("contract_count", depositor_key)
    )
    deltas_df = (
        explode_interval_boundaries(contracts(open_tables(spark, data_dir)), calendar)
        .groupBy(*depositor_key, "slot")
        .agg(F.sum("sign").alias("contract_count"), *named(amounts))
        .withColumn("depositor_count", depositor_delta)
    )
    measures = {
        name: F.sum(name) for name in ("contract_count", "depositor_count", *amounts)
    }
    totals_df = compute_running_totals(
        build_contract_products(spark), deltas_df, ["product"], calendar, measures
    )
    return totals_df.select(
        "product", calendar.date_of().alias("report_date"), *measures
    )


def contract_rollforward(
    spark: SparkSession,
    data_dir: Source,
    first: DateLike = HISTORY_START,
    last: DateLike = HISTORY_END,
    rates: Rates = REPORT_RATES,
) -> DataFrame:
    """Reconcile each month's opening and closing contract totals by amounts placed and matured."""
    # An extra leading month absorbs all earlier events and provides the first opening total.
    calendar = MonthEndCalendar(month_end(first, -1), last)
    product_key = ["product"]
    amount_vnd = rates.to_vnd("amount")
    sign = col("sign")
    cumulative_df = compute_running_totals(
        build_contract_products(spark),
        explode_interval_boundaries(contracts(open_tables(spark, data_dir)), calendar),
        product_key,
        calendar,
        {
            "placed": sum_money(amount_vnd, sign > 0),
            "matured": sum_money(amount_vnd, sign < 0),
        },
    )
    outstanding = col("placed") - col("matured")
    measures = {
        "opening_vnd": lag(outstanding).over(slot_window(product_key)),
        "placed_vnd": level_delta("placed", product_key),
        "matured_vnd": level_delta("matured", product_key),
        "closing_vnd": outstanding,
    }
    return (
        cumulative_df.withColumns(measures)
        .where(col("slot") > 0)
        .select(
            "product", month_start(calendar.date_of()).alias("month_start"), *measures
        )
    )


def funded_spells(
    spark: SparkSession, data_dir: Source, rates: Rates = REPORT_RATES
) -> DataFrame:
    """Merge each customer's contracts into continuous periods, with the peak amount of each.

    A contract that starts on the day another matures extends the same period.
    """
    calendar = DailyCalendar()
    customer_key = ["customer_id"]
    sign = col("sign")
    contracts_df = contracts(open_tables(spark, data_dir)).where(
        col("customer_id").isNotNull()
    )
    events_df = (
        explode_interval_boundaries(contracts_df, calendar)
        .groupBy(*customer_key, "slot")
        .agg(
            count_if(sign > 0).alias("opened"),
            F.sum(sign).alias("net_opened"),
            sum_money(rates.to_vnd("amount") * sign).alias("change"),
        )
        .withColumns(
            {
                "turn": presence_delta("net_opened", customer_key),
                "held": F.sum("change").over(cumulative_slot_window(customer_key)),
            }
        )
        .withColumn(
            "spell_no",
            count_if(col("turn") > 0).over(cumulative_slot_window(customer_key)),
        )
    )
    periods_df = events_df.groupBy(*customer_key, "spell_no").agg(
        calendar.date_of(F.min("slot")).alias("spell_start"),
        calendar.date_of(F.max("slot")).alias("spell_end"),
        F.sum("opened").alias("contract_count"),
        wide(F.max(when(col("turn") >= 0, col("held")))).alias("peak_vnd"),
    )
    return periods_df.drop("spell_no")


def saver_cohort_retention(
    spark: SparkSession, data_dir: Source, last: DateLike = HISTORY_END
) -> DataFrame:
    """Compute month-end retention for saver cohorts, defined by month of first savings contract."""
    calendar = MonthEndCalendar(date.min, last)
    customer_key = ["customer_id"]
    cohort_key = ["cohort"]
    savings_df = open_tables(spark, data_dir).savings.where(
        col("customer_id").isNotNull()
    )
    deltas_df = (
        explode_interval_boundaries(savings_df, calendar)
        .where(col("slot") < len(calendar))
        .groupBy(*customer_key, "slot")
        .agg(F.sum("sign").alias("net_opened"))
        .withColumns(
            {
                "cohort": F.min("slot").over(cumulative_slot_window(customer_key)),
                "turn": presence_delta("net_opened", customer_key),
            }
        )
        .groupBy(*cohort_key, "slot")
        .agg(
            count_if(col("slot") == col("cohort")).alias("cohort_size"),
            F.sum("turn").alias("active_count"),
        )
    )
    running_counts = {
        name: F.sum(name).over(cumulative_slot_window(cohort_key))
        for name in ("cohort_size", "active_count")
    }
    return forward_fill_slots(
        deltas_df.withColumns(running_counts), cohort_key, calendar
    ).select(
        month_start(calendar.date_of("cohort")).alias("cohort_month"),
        calendar.date_of().alias("month_end"),
        *running_counts,
        percent("active_count", "cohort_size").alias("retained_pct"),
    )
