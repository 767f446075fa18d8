"""Calendars of report dates, indexed from 0.

A day's *slot* is the index of the first report date on or after it, i.e. the first report that
includes that day's activity. Days before the calendar map to slot 0 and days after it to slot
`len(calendar)`. Bucketing rows by slot avoids a cross join with the report dates.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterable
from datetime import date
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    bit_count,
    call_function,
    date_add,
    datediff,
    floor,
    get,
    greatest,
    last_day,
    least,
    lit,
    month,
    sequence,
    split,
    to_date,
    year,
)

from depositlens.functions.columns import ColumnLike, as_column
from depositlens.functions.dates import DateLike, as_date, date_literal, month_end

# Number of bits in a bigint, excluding the sign bit.
_PAGE_DAYS = 63


class Calendar(ABC):
    """Report dates in ascending order, from `first` to `last`."""

    def __init__(self, first: date, last: date):
        if last < first:
            raise ValueError(
                f"a calendar cannot end on {last}, before it starts on {first}"
            )
        self.first = first
        self.last = last

    @abstractmethod
    def __len__(self) -> int:
        """Return the number of report dates."""

    @abstractmethod
    def slot_of(self, timestamp: ColumnLike) -> Column:
        """Return the slot for a non-null date or timestamp."""

    @abstractmethod
    def date_of(self, slot: ColumnLike = "slot") -> Column:
        """Return the report date for a slot."""

    def slots(self) -> Column:
        """Return an array column with the slot of every report date."""
        return sequence(lit(0), lit(len(self) - 1))

    def _clamped(self, offset: Column) -> Column:
        return least(greatest(offset, lit(0)), lit(len(self)))


class DailyCalendar(Calendar):
    """Every day from `first` to `last`, defaulting to the full supported date range."""

    def __init__(self, first: DateLike = date.min, last: DateLike = date.max):
        super().__init__(as_date(first), as_date(last))

    def __len__(self) -> int:
        return (self.last - self.first).days + 1

    def slot_of(self, timestamp: ColumnLike) -> Column:
        return self._clamped(datediff(to_date(timestamp), date_literal(self.first)))

    def date_of(self, slot: ColumnLike = "slot") -> Column:
        return date_add(date_literal(self.first), as_column(slot))


class MonthEndCalendar(Calendar):
    """Month-end dates from the month of `first` through the month of `last`."""

    def __init__(self, first: DateLike, last: DateLike):
        super().__init__(month_end(first), month_end(last))

    def __len__(self) -> int:
        return (
            (self.last.year - self.first.year) * 12
            + self.last.month
            - self.first.month
            + 1
        )

    def slot_of(self, timestamp: ColumnLike) -> Column:
        day = to_date(timestamp)
        return self._clamped(
            (year(day) - self.first.year) * 12 + month(day) - self.first.month
        )

    def date_of(self, slot: ColumnLike = "slot") -> Column:
        return last_day(add_months(date_literal(self.first), as_column(slot)))

    @property
    def dates(self) -> list[date]:
        """The report dates."""
        return [month_end(self.first, slot) for slot in range(len(self))]


class CustomCalendar(Calendar):
    """A calendar of arbitrary report dates.

    Days from the first date onward are split into fixed-size pages. Each page has a bitmap of its
    report dates and a cumulative count of the dates on earlier pages, so computing a slot takes two
    array lookups in generated code.
    """

    def __init__(self, dates: Iterable[DateLike]):
        self.dates = sorted(set(map(as_date, dates)))
        if not self.dates:
            raise ValueError("a calendar needs at least one date")
        super().__init__(self.dates[0], self.dates[-1])

    def __len__(self) -> int:
        return len(self.dates)

    def slot_of(self, timestamp: ColumnLike) -> Column:
        # An empty sentinel page at the end covers all later days.
        bitmaps = [0] * ((self.last - self.first).days // _PAGE_DAYS + 2)
        for report_date in self.dates:
            page, bit = divmod((report_date - self.first).days, _PAGE_DAYS)
            bitmaps[page] |= 1 << bit
        prefix_counts = accumulate(map(int.bit_count, bitmaps), initial=0)

        offset = greatest(
            datediff(to_date(timestamp), date_literal(self.first)), lit(0)
        )
        page = least(floor(offset / _PAGE_DAYS), lit(len(bitmaps) - 1)).cast("int")
        prior_days_mask = (
            call_function("shiftleft", lit(1).cast("bigint"), offset % _PAGE_DAYS) - 1
        )
        prior_date_bits = get(_array_literal(bitmaps, "bigint"), page).bitwiseAND(
            prior_days_mask
        )
        return get(_array_literal(prefix_counts, "int"), page) + bit_count(
            prior_date_bits
        )

    def date_of(self, slot: ColumnLike = "slot") -> Column:
        return get(_array_literal(self.dates, "date"), as_column(slot))


def _array_literal(values: Iterable[object], element_type: str) -> Column:
    """Build an array literal from a single string, avoiding a JVM call per element."""
    return split(lit(",".join(map(str, values))), ",").cast(f"array<{element_type}>")
