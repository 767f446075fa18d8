"""Helpers for binding report dates as parameters and comparing them with timestamp columns.

Ledger timestamps are local and timezone-naive, so nothing here depends on the session time zone.
"""

from __future__ import annotations

import re
from calendar import monthrange
from collections.abc import Iterable, Mapping
from datetime import date, timedelta
from enum import Enum
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    col,
    expr,
    lit,
    pmod,
    to_date,
    trunc,
    when,
)

from depositlens.functions.columns import ColumnLike, as_column

DateLike = date | str

# Dates keyed by output column name, so that equal dates still get separate columns.
NamedDates = Mapping[str, DateLike]

_ISO_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"


def as_date(value: DateLike) -> date:
    """Convert a value to a date. Strings must be valid dates in strict YYYY-MM-DD format."""
    text = str(value)
    if not re.fullmatch(_ISO_DATE_PATTERN, text):
        raise ValueError(f"expected a date written YYYY-MM-DD, got {value!r}")
    return date.fromisoformat(text)


def parse_date(text: ColumnLike) -> Column:
    """Parse a string column using the same rules as `as_date`. Invalid values become null."""
    text = as_column(text)
    return when(text.rlike(rf"\A{_ISO_DATE_PATTERN}\z"), text.try_cast("date"))


def date_literal(value: DateLike) -> Column:
    """Return the date as a literal, which allows predicate pushdown."""
    return expr(f"DATE '{as_date(value)}'")


def period(opening: DateLike, closing: DateLike) -> dict[str, date]:
    """Return a report's opening and closing dates, which may be in either order or equal."""
    return {"opening": as_date(opening), "closing": as_date(closing)}


def distinct_dates(days: Iterable[DateLike]) -> dict[str, date]:
    """Return the sorted distinct dates keyed by column name, for results with one row per date."""
    return {
        f"day_{index}": day for index, day in enumerate(sorted(set(map(as_date, days))))
    }


def month_end(day: DateLike, months_later: int = 0) -> date:
    """Return the last day of the month that is `months_later` months after `day`."""
    day = as_date(day)
    year, month = divmod(day.year * 12 + day.month - 1 + months_later, 12)
    return date(year, month + 1, monthrange(year, month + 1)[1])


def month_start(moment: ColumnLike) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return trunc(to_date(moment), "month")


def epoch_micros(moment: ColumnLike) -> Column:
    """Convert a timestamp to microseconds since the Unix epoch, treating every day as 24 hours."""
    elapsed = as_column(moment) - expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return (elapsed.cast("decimal(19,6)") * 1_000_000).cast("bigint")


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds, the unit of `epoch_micros`."""
    return duration // timedelta(microseconds=1)


def time_bucket_index(moment: ColumnLike, width: timedelta) -> Column:
    """Return the index of the timestamp's fixed-width bucket. Bucket 0 starts at the Unix epoch."""
    elapsed = epoch_micros(moment)
    width_micros = lit(to_micros(width))
    return call_function("div", elapsed - pmod(elapsed, width_micros), width_micros)


class Cutoff(Enum):
    """The latest time of day at which a transaction is included in a report date."""

    END_OF_DAY = "23:59:59.999999"
    MIDNIGHT = "00:00:00"

    def admits(self, moment: ColumnLike, day: DateLike) -> Column:
        """Check whether `moment` is at or before the cutoff on `day`."""
        return as_column(moment) <= expr(f"TIMESTAMP_NTZ '{as_date(day)} {self.value}'")


def is_active(
    day: DateLike, start: str = "start_date", end: str = "maturity_date"
) -> Column:
    """Check whether `day` is in the half-open interval [start, end); null if undated."""
    literal = date_literal(day)
    return (col(start) <= literal) & (col(end) > literal)


def is_active_on_any(days: Iterable[DateLike]) -> Column:
    """Check whether a contract is active on at least one of the given days."""
    return reduce(or_, map(is_active, days))


def is_ever_active(start: str = "start_date", end: str = "maturity_date") -> Column:
    """Check whether the interval covers at least one day; null if either bound is null."""
    return col(start) < col(end)
