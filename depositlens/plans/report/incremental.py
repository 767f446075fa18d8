"""Incremental report built from month-end balance snapshots instead of the full ledger history."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from depositlens.defaults import CLOSING_DATE, OPENING_DATE
from depositlens.functions.dates import DateLike, month_end, period
from depositlens.functions.money import REPORT_RATES, Rates
from depositlens.operators.rows import append
from depositlens.plans.report import corrected
from depositlens.plans.storage.balances import BALANCES_SCHEMA, refresh_snapshots
from depositlens.plans.storage.ledger_files import LedgerFiles
from depositlens.sources.store import resolve_store_dir
from depositlens.sources.tables import Source, open_tables


def report_from_snapshots(
    spark: SparkSession,
    data_dir: Source,
    store_dir: str | None = None,
    opening: DateLike = OPENING_DATE,
    closing: DateLike = CLOSING_DATE,
    rates: Rates = REPORT_RATES,
) -> DataFrame:
    """Build the deposit report from each date's latest month-end snapshot plus later ledger rows.

    The two snapshots are first created, or refreshed with newly arrived ledger files, so the result
    always matches `deposit_report`. Apart from those files, a month-end date reads no ledger data,
    and any other date reads one month of it.
    """
    month_ends = {
        day: _latest_month_end(day) for day in period(opening, closing).values()
    }
    store_dir = resolve_store_dir(spark, store_dir)
    ledger = LedgerFiles(spark, data_dir, store_dir)
    snapshots = refresh_snapshots(ledger, store_dir, month_ends.values())

    # Snapshots contain actual ledger rows, so their union with later rows can replace the ledger.
    later_rows = (
        ledger.rows_between(end, day) for day, end in month_ends.items() if end < day
    )
    compacted_ledger = append(snapshots.read(month_ends.values()), *later_rows).select(
        *BALANCES_SCHEMA
    )
    tables = open_tables(spark, data_dir).with_ledger(compacted_ledger)
    return corrected.report(tables, opening, closing, rates)


def _latest_month_end(day: date) -> date:
    """Return the latest month end on or before `day`."""
    return day if day == month_end(day) else month_end(day, -1)
