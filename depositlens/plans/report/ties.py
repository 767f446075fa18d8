"""Sensitivity of the report to tie-breaking among ledger rows with the same latest timestamp."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from depositlens.defaults import CLOSING_DATE, OPENING_DATE
from depositlens.functions.columns import named
from depositlens.functions.dates import DateLike, date_literal, distinct_dates
from depositlens.functions.money import REPORT_RATES, Rates, wide
from depositlens.operators.rows import append, explode_variants
from depositlens.operators.snapshots import TIE_BREAK_FIELDS, get_tied_balances
from depositlens.operators.totals import window_total
from depositlens.plans.book import CONTRACT_PRODUCTS, DEMAND, BALANCE_KEY, holdings
from depositlens.plans.report.corrected import populate_template_from_holdings
from depositlens.plans.report.layout import with_report_line_numbers, is_header
from depositlens.sources.tables import Source, open_tables


def report_tie_break_range(
    spark: SparkSession,
    data_dir: Source,
    opening: DateLike = OPENING_DATE,
    closing: DateLike = CLOSING_DATE,
    sequence: str = "txn_id",
    rates: Rates = REPORT_RATES,
) -> DataFrame:
    """Return each report line with ties broken by sequence, plus its range over all tie-breaks.

    When an account's latest rows in a currency share a timestamp, `sequence_vnd` uses the row with
    the highest value in the ledger column given by `sequence`. `low_vnd` and `high_vnd` use the
    minimum and maximum balance, treating null as 0. All three are computed in a single pass over
    the ledger. Duplicate dates are reported once.
    """
    tables = open_tables(spark, data_dir)
    dates = distinct_dates([opening, closing])
    amount_cols = {
        f"{name}_{tie_break}": (name, tie_break)
        for name in dates
        for tie_break in TIE_BREAK_FIELDS
    }
    balances_df = get_tied_balances(tables.ledger, BALANCE_KEY, dates, sequence).select(
        lit(DEMAND).alias("product"),
        col("account_id").alias("holder_id"),
        "currency",
        *named(
            {
                column: col(name)[tie_break]
                for column, (name, tie_break) in amount_cols.items()
            }
        ),
    )
    contracts_df = holdings(tables, dates, CONTRACT_PRODUCTS).withColumns(
        {column: col(name) for column, (name, _) in amount_cols.items()}
    )
    details_df = populate_template_from_holdings(
        tables, append(balances_df, contracts_df), list(amount_cols), rates
    )
    header_total_exprs = {
        column: when(is_header(), window_total(column, ["section_no"])).otherwise(
            col(column)
        )
        for column in amount_cols
    }
    date_variants = (
        {"report_date": date_literal(report_date), "line_no": col("line_no")}
        | {
            f"{tie_break}_vnd": wide(f"{name}_{tie_break}")
            for tie_break in TIE_BREAK_FIELDS
        }
        for name, report_date in dates.items()
    )
    lines_df = with_report_line_numbers(details_df).withColumns(header_total_exprs)
    return lines_df.select(explode_variants(*date_variants)).orderBy(
        "report_date", "line_no"
    )
