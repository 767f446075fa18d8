"""Batch processing of queued report requests.

Thousands of pending requests share one scan of the tables: the report lines are computed once per
distinct requested date, and each request is then joined to the lines for its two dates.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    every,
    explode,
    greatest,
    lit,
    pmod,
    when,
)

from depositlens.functions.calendars import CustomCalendar
from depositlens.functions.dates import parse_date
from depositlens.functions.money import REPORT_RATES, Rates, or_zero, unrounded_percent
from depositlens.operators.joins import skew_safe_join
from depositlens.operators.rows import append
from depositlens.operators.totals import window_total
from depositlens.plans.report.corrected import (
    build_line_history,
    with_headers_and_shares,
)
from depositlens.plans.report.layout import (
    LINE_KEY,
    REPORT_SCHEMA,
    build_report_template,
    with_report_line_numbers,
    is_section_total,
)
from depositlens.sources.schemas import TABLE_SCHEMAS
from depositlens.sources.scratch import materialize
from depositlens.sources.store import StoredTable, resolve_store_dir
from depositlens.sources.tables import BankTables, Source, open_tables

_PERIODS = ("opening", "closing")
_DATE_PAIRS_PER_PASS = 5000
# Report values have a precision of 18 and a scale of 2.
_OVERFLOW_THRESHOLD = 10**16


def open_reports_table(spark: SparkSession, store_dir: str) -> StoredTable:
    """Return the table that stores the report lines of all completed requests."""
    request_schema = {
        "request_id": "bigint",
        "opening_date": "date",
        "closing_date": "date",
    }
    schema = {
        **request_schema,
        "section_no": "int",
        "is_total": "boolean",
        **REPORT_SCHEMA,
    }
    return StoredTable(spark, f"{store_dir}/reports", schema)


def rejected_requests(spark: SparkSession, store_dir: str) -> StoredTable:
    """Return the table of queued requests that cannot be processed, each with its `reason`."""
    schema = {**TABLE_SCHEMAS["report_requests"], "reason": "string"}
    return StoredTable(spark, f"{store_dir}/rejected_requests", schema)


def report_batch_run(
    spark: SparkSession,
    data_dir: Source,
    store_dir: str | None = None,
    rates: Rates = REPORT_RATES,
) -> DataFrame:
    """Run and store the report for every queued pair of dates, and return its section totals.

    Requests already in the store are skipped, and a store only accepts the rates it was created
    with. Each request is written atomically and at most once. A request with an invalid date or a
    value exceeding 18 digits is recorded with its rejection reason and does not block the others.
    """
    store_dir = resolve_store_dir(spark, store_dir)
    tables = open_tables(spark, data_dir)
    reports = open_reports_table(spark, store_dir)
    reports.pin_parameters(rates=rates)

    checked = _with_rejection_reason(tables.requests)
    valid = checked.where(col("reason") == "")
    parsed_dates = {f"{p}_date": parse_date(f"{p}_date") for p in _PERIODS}
    pending = valid.join(reports.read(), "request_id", "left_anti").withColumns(
        parsed_dates
    )
    for requests, calendar in _iter_request_batches(pending):
        reports.add(
            _build_request_reports(
                requests, _build_lines_by_date(tables, calendar, rates)
            )
        )

    unwritten = valid.join(reports.read(), "request_id", "left_anti")
    overflowed = unwritten.withColumn("reason", lit("a figure overflows 18 digits"))
    rejected_requests(spark, store_dir).replace(
        append(checked.where("reason != ''"), overflowed)
    )
    totals = reports.read().where("is_total")
    return totals.select("request_id", "section_no", "opening_amount", "closing_amount")


def _with_rejection_reason(requests: DataFrame) -> DataFrame:
    """Add a `reason` column listing each request's validation errors, empty if it is valid."""
    errors = (
        when(col(name).isNull(), f"{name} is missing").when(
            parse_date(name).isNull(), f"{name} is not a real day written YYYY-MM-DD"
        )
        for name in ("opening_date", "closing_date")
    )
    return requests.withColumn("reason", concat_ws("; ", *errors))


def _iter_request_batches(
    requests: DataFrame,
) -> Iterator[tuple[DataFrame, CustomCalendar]]:
    """Yield each batch of requests with a calendar of its dates.

    The dates become a literal in the query plan, so batching keeps its size bounded.
    """
    date_cols = ["opening_date", "closing_date"]
    num_batches = math.ceil(
        requests.select(*date_cols).distinct().count() / _DATE_PAIRS_PER_PASS
    )
    for batch_id in range(num_batches):
        batch = requests.where(pmod(F.hash(*date_cols), lit(num_batches)) == batch_id)
        if dates := batch.select(explode(array(*date_cols))).distinct().collect():
            yield batch, CustomCalendar(day for (day,) in dates)


def _drop_overflowing_dates(lines: DataFrame) -> DataFrame:
    """Drop all lines of any slot in which an amount, total or percentage would overflow."""
    amount = F.abs("total_vnd")
    total = F.abs("section_total")
    share = or_zero(unrounded_percent(amount, total))
    in_range = (greatest(amount, total) < _OVERFLOW_THRESHOLD) & (
        share < _OVERFLOW_THRESHOLD
    )
    return (
        lines.withColumn(
            "section_total", window_total("total_vnd", ["slot", "section_no"])
        )
        .withColumn("all_fit", every(in_range).over(Window.partitionBy("slot")))
        .where("all_fit")
    )


def _build_lines_by_date(
    tables: BankTables, calendar: CustomCalendar, rates: Rates
) -> DataFrame:
    """Compute each line's `amount` and `pct` per `date`, excluding dates that overflow."""
    history = build_line_history(tables, calendar, rates)
    lines = skew_safe_join(
        history,
        with_report_line_numbers(build_report_template(tables)),
        LINE_KEY,
        match_nulls=True,
    )
    lines = _drop_overflowing_dates(lines)
    report_lines = with_headers_and_shares(lines, ["total_vnd"], by=["slot"]).select(
        calendar.date_of().alias("date"),
        "line_no",
        "section_no",
        is_section_total().alias("is_total"),
        "section",
        "item",
        col("total_vnd_amount").alias("amount"),
        col("total_vnd_pct").alias("pct"),
    )
    return materialize(report_lines, "lines-by-date")


def _build_request_reports(requests: DataFrame, lines: DataFrame) -> DataFrame:
    """Join each request to the report lines for its opening and closing dates."""
    opening, closing = (
        lines.withColumnsRenamed(
            {name: f"{p}_{name}" for name in ("date", "amount", "pct")}
        )
        for p in _PERIODS
    )
    closing = closing.select("closing_date", "line_no", "closing_amount", "closing_pct")
    return requests.join(opening, "opening_date").join(
        closing, ["closing_date", "line_no"]
    )
