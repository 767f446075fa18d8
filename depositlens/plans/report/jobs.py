"""Jobs that build the report and its sections, in corrected and as-written modes.

The two dates may be in either order or equal. The as-written jobs default to the later date
first, matching how the legacy report was called.
"""

from __future__ import annotations

from typing import Literal

from pyspark.sql import DataFrame, SparkSession

from depositlens.defaults import CLOSING_DATE, OPENING_DATE
from depositlens.functions.dates import DateLike
from depositlens.functions.money import REPORT_RATES, Rates, to_money
from depositlens.plans.report import as_written, corrected
from depositlens.plans.report.layout import (
    HEADINGS,
    Section,
    build_report_template,
    with_report_line_numbers,
)
from depositlens.plans.report.membership import CUSTOMER_SECTIONS
from depositlens.sources.tables import BankTables, Source, open_tables

Mode = Literal["corrected", "as_written"]
MODES = {"corrected": corrected.report, "as_written": as_written.report}


def build_report(
    tables: BankTables,
    opening: DateLike,
    closing: DateLike,
    mode: Mode = "corrected",
    rates: Rates = REPORT_RATES,
) -> DataFrame:
    """Build the full report from tables of any source, ordered by line number."""
    if mode not in MODES:
        raise ValueError(f"mode must be one of {', '.join(MODES)}, got {mode!r}")
    return MODES[mode](tables, opening, closing, rates)


def deposit_report(
    spark: SparkSession,
    data_dir: Source,
    opening: DateLike = OPENING_DATE,
    closing: DateLike = CLOSING_DATE,
    rates: Rates = REPORT_RATES,
) -> DataFrame:
    """Build the full deposit report for two dates, in VND, with totals and percentages.

    Each header is the sum of its detail lines, and each detail line shows its percentage of the
    header total for the same date. The job fails if an amount exceeds 18 digits.
    """
    return build_report(
        open_tables(spark, data_dir), opening, closing, "corrected", rates
    )


def deposit_report_as_written(
    spark: SparkSession,
    data_dir: Source,
    opening: DateLike = CLOSING_DATE,
    closing: DateLike = OPENING_DATE,
    rates: Rates = REPORT_RATES,
) -> DataFrame:
    """Build the full report with the legacy rules, defects included, for parity checks."""
    return build_report(
        open_tables(spark, data_dir), opening, closing, "as_written", rates
    )


def report_for_print(
    spark: SparkSession,
    data_dir: Source,
    opening: DateLike = OPENING_DATE,
    closing: DateLike = CLOSING_DATE,
    rates: Rates = REPORT_RATES,
    mode: Mode = "corrected",
) -> DataFrame:
    """Build the full report with the Vietnamese column headings shown to end users."""
    report = build_report(open_tables(spark, data_dir), opening, closing, mode, rates)
    return report.withColumnsRenamed(HEADINGS)


def report_layout(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Return the numbered report template: the fixed lines plus one line per enterprise type."""
    template = with_report_line_numbers(
        build_report_template(open_tables(spark, data_dir))
    )
    return template.select("line_no", "section", "item").orderBy("line_no")


def report_by_product(
    spark: SparkSession,
    data_dir: Source,
    opening: DateLike = OPENING_DATE,
    closing: DateLike = CLOSING_DATE,
    rates: Rates = REPORT_RATES,
) -> DataFrame:
    """Build sections I and II with their headers. These sections need no customer data."""
    sections = [Section.DEMAND, Section.CONTRACTS]
    return corrected.report(
        open_tables(spark, data_dir), opening, closing, rates, sections
    )


def report_by_customer_class(
    spark: SparkSession,
    data_dir: Source,
    opening: DateLike = OPENING_DATE,
    closing: DateLike = CLOSING_DATE,
    rates: Rates = REPORT_RATES,
) -> DataFrame:
    """Build sections III and IV only, numbered from 1, with each header before its detail lines."""
    tables = open_tables(spark, data_dir)
    return corrected.report(tables, opening, closing, rates, CUSTOMER_SECTIONS)


def demand_by_currency(
    spark: SparkSession,
    data_dir: Source,
    opening: DateLike = OPENING_DATE,
    closing: DateLike = CLOSING_DATE,
    rates: Rates = REPORT_RATES,
) -> DataFrame:
    """Build section I: demand deposits in VND and in foreign currency."""
    tables = open_tables(spark, data_dir)
    return corrected.section_lines(tables, Section.DEMAND, opening, closing, rates)


def term_by_currency(
    spark: SparkSession,
    data_dir: Source,
    opening: DateLike = OPENING_DATE,
    closing: DateLike = CLOSING_DATE,
    rates: Rates = REPORT_RATES,
) -> DataFrame:
    """Build section II: active savings and term contracts in VND and in foreign currency."""
    tables = open_tables(spark, data_dir)
    return corrected.section_lines(tables, Section.CONTRACTS, opening, closing, rates)


def deposits_by_enterprise_type(
    spark: SparkSession,
    data_dir: Source,
    opening: DateLike = OPENING_DATE,
    closing: DateLike = CLOSING_DATE,
    rates: Rates = REPORT_RATES,
) -> DataFrame:
    """Build section III: organisations' term contracts plus demand balances, by enterprise type."""
    tables = open_tables(spark, data_dir)
    return corrected.section_lines(
        tables, Section.ORGANISATIONS, opening, closing, rates
    )


def individual_deposits(
    spark: SparkSession,
    data_dir: Source,
    opening: DateLike = OPENING_DATE,
    closing: DateLike = CLOSING_DATE,
    rates: Rates = REPORT_RATES,
) -> DataFrame:
    """Build section IV: individuals' savings contracts plus demand balances."""
    tables = open_tables(spark, data_dir)
    return corrected.section_lines(tables, Section.INDIVIDUALS, opening, closing, rates)


def demand_by_currency_as_written(
    spark: SparkSession,
    data_dir: Source,
    opening: DateLike = CLOSING_DATE,
    closing: DateLike = OPENING_DATE,
    rates: Rates = REPORT_RATES,
) -> DataFrame:
    """Build legacy section I: each date's sum multiplied by the other date's balance count."""
    tables = open_tables(spark, data_dir)
    lines = as_written.build_section_lines(
        tables, Section.DEMAND, opening, closing, rates
    )
    return lines.withColumnRenamed("place", "line_no")


def term_by_currency_as_written(
    spark: SparkSession,
    data_dir: Source,
    opening: DateLike = CLOSING_DATE,
    closing: DateLike = OPENING_DATE,
    rates: Rates = REPORT_RATES,
) -> DataFrame:
    """Build legacy section II: one line each for VND, USD and EUR; other currencies are dropped."""
    tables = open_tables(spark, data_dir)
    lines = as_written.build_section_lines(
        tables, Section.CONTRACTS, opening, closing, rates
    )
    amounts = {name: to_money(name) for name in ("opening_amount", "closing_amount")}
    return lines.withColumnRenamed("place", "line_no").withColumns(amounts)


def deposits_by_enterprise_type_as_written(
    spark: SparkSession,
    data_dir: Source,
    opening: DateLike = CLOSING_DATE,
    closing: DateLike = OPENING_DATE,
    rates: Rates = REPORT_RATES,
) -> DataFrame:
    """Build legacy section III.

    Balances are repeated per contract, totals are matched by name, and each line is duplicated.
    """
    tables = open_tables(spark, data_dir)
    lines = as_written.build_section_lines(
        tables, Section.ORGANISATIONS, opening, closing, rates
    )
    return lines.withColumnRenamed("place", "copy_no")


def individual_deposits_as_written(
    spark: SparkSession,
    data_dir: Source,
    opening: DateLike = CLOSING_DATE,
    closing: DateLike = OPENING_DATE,
    rates: Rates = REPORT_RATES,
) -> DataFrame:
    """Build legacy section IV: unconverted balances repeated per savings contract, in whole VND."""
    tables = open_tables(spark, data_dir)
    lines = as_written.build_section_lines(
        tables, Section.INDIVIDUALS, opening, closing, rates
    )
    return lines.withColumnRenamed("place", "line_no")
