"""Supplementary report analyses: subtotals, ratios, trends and reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, lag, when

from depositlens.defaults import CLOSING_DATE, HISTORY_END, HISTORY_START, OPENING_DATE
from depositlens.functions.calendars import MonthEndCalendar
from depositlens.functions.dates import DateLike, period
from depositlens.functions.money import REPORT_RATES, Rates, percent, sum_money, wide
from depositlens.operators.joins import skew_safe_join, join_aggregates_or_zero
from depositlens.operators.timelines import slot_window
from depositlens.operators.totals import pct_of_base_section, rollup_with_subtotals
from depositlens.plans.book import holdings
from depositlens.plans.report.corrected import populate_template, build_line_history
from depositlens.plans.report.layout import (
    LINE_KEY,
    Section,
    build_report_template,
    with_report_line_numbers,
)
from depositlens.plans.report.membership import (
    CUSTOMER_SECTIONS,
    HOLDER_KEY,
    build_line_attribution,
    members,
)
from depositlens.sources.tables import Source, open_tables

# Demand deposits are compared with individuals, and contracts with organisations.
BASE_SECTION = {1: 4, 2: 3, 3: 2, 4: 1}


def section_subtotals(
    spark: SparkSession,
    data_dir: Source,
    opening: DateLike = OPENING_DATE,
    closing: DateLike = CLOSING_DATE,
    rates: Rates = REPORT_RATES,
) -> DataFrame:
    """Roll up deposits in VND by product and currency, with product subtotals and a grand total."""
    dates = period(opening, closing)
    amounts = {f"{name}_amount": rates.to_vnd(name) for name in dates}
    deposits = holdings(open_tables(spark, data_dir), dates)
    return rollup_with_subtotals(deposits, ["product", "currency"], amounts)


def cross_section_ratio(
    spark: SparkSession,
    data_dir: Source,
    as_of: DateLike = CLOSING_DATE,
    rates: Rates = REPORT_RATES,
) -> DataFrame:
    """Return each section's total as a percentage of its base section's total."""
    section = col("section_no")
    base_section = coalesce(
        *(
            when(section == section_no, base_no)
            for section_no, base_no in BASE_SECTION.items()
        )
    )
    lines = populate_template(open_tables(spark, data_dir), {"amount": as_of}, rates)
    totals = lines.groupBy(section).agg(sum_money("amount").alias("amount_vnd"))
    ratio = pct_of_base_section("amount_vnd", "section_no", BASE_SECTION)
    return totals.withColumns({"base_section_no": base_section, "ratio_pct": ratio})


def monthly_type_trend(
    spark: SparkSession,
    data_dir: Source,
    start_date: DateLike = HISTORY_START,
    end_date: DateLike = HISTORY_END,
    rates: Rates = REPORT_RATES,
) -> DataFrame:
    """Return month-end section III deposits per type code, with month-over-month growth."""
    months = MonthEndCalendar(start_date, end_date)
    history = build_line_history(
        open_tables(spark, data_dir), months, rates, [Section.ORGANISATIONS]
    )
    previous_total = lag("total_vnd").over(slot_window(LINE_KEY))
    return history.where(col("line_code").isNotNull()).select(
        col("line_code").alias("type_code"),
        months.date_of().alias("month_end"),
        "demand_vnd",
        "term_vnd",
        percent(col("total_vnd") - previous_total, previous_total).alias("growth_pct"),
    )


def section_reconciliation(
    spark: SparkSession,
    data_dir: Source,
    as_of: DateLike = CLOSING_DATE,
    rates: Rates = REPORT_RATES,
) -> DataFrame:
    """Reconcile sections III + IV with I + II by how many times III + IV count each holding.

    `gap_vnd` sums to the total of the customer sections minus that of the product sections.
    """
    tables = open_tables(spark, data_dir)
    holder_totals = (
        holdings(tables, {"amount": as_of})
        .groupBy(*HOLDER_KEY)
        .agg(
            count("*").alias("holdings"), sum_money(rates.to_vnd("amount")).alias("vnd")
        )
    )
    # A duplicated type code produces two report lines, so its deposits are counted twice.
    line_counts = (
        build_report_template(tables, CUSTOMER_SECTIONS, headers=False)
        .groupBy(*LINE_KEY)
        .count()
    )
    attributed_totals = join_aggregates_or_zero(
        holder_totals,
        skew_safe_join(build_line_attribution(tables), line_counts, LINE_KEY),
        HOLDER_KEY,
        {"times_counted": F.sum(col("times") * col("count"))},
    )
    return (
        attributed_totals.groupBy("product", "times_counted")
        .agg(
            F.sum("holdings").alias("holding_count"),
            sum_money("vnd").alias("amount_vnd"),
        )
        .withColumn("gap_vnd", wide(col("amount_vnd") * (col("times_counted") - 1)))
    )


def records_per_line(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Count records and distinct customers per detail line of sections III and IV, or 0 if none."""
    tables = open_tables(spark, data_dir)
    counts = {
        "record_count": count("*"),
        "customer_count": count_distinct("customer_id"),
    }
    template = build_report_template(tables, CUSTOMER_SECTIONS, headers=False)
    lines = with_report_line_numbers(
        join_aggregates_or_zero(template, members(tables), LINE_KEY, counts)
    )
    return lines.select("line_no", "item", *counts)


def record_line_labels(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Join each customer record to the label of every report line it contributes to."""
    tables = open_tables(spark, data_dir)
    template = build_report_template(tables, CUSTOMER_SECTIONS, headers=False)
    return skew_safe_join(members(tables), template, LINE_KEY).select(
        "customer_id", "account_id", "item"
    )
