"""Tests for column functions against pure-Python reference results."""

from bisect import bisect_left
from datetime import date, timedelta
from decimal import Decimal
from fractions import Fraction

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from depositlens import Rates
from depositlens.functions.calendars import (
    DailyCalendar,
    CustomCalendar,
    MonthEndCalendar,
)
from depositlens.functions.dates import month_end, parse_date
from depositlens.functions.money import add_totals, to_money, percent, whole_vnd
from depositlens.functions.text import label, like_name, loose_code
from depositlens.operators.rows import create_literal_df
from tests.support.comparing import collect_rows


def evaluate(spark, column_fn, *cases):
    """Evaluate a column function on each tuple of arguments and return the results."""
    column_names = [f"argument_{index}" for index in range(len(cases[0]))]
    result_df = create_literal_df(spark, column_names, cases).select(
        column_fn(*column_names)
    )
    return [value for (value,) in collect_rows(result_df)]


def exact_percent(numerator, denominator):
    if not denominator:
        return None
    basis_points = Fraction(numerator) / Fraction(denominator) * 10_000
    return Decimal(int(basis_points + Fraction(1 if basis_points > 0 else -1, 2))) / 100


def amount_strategy(max_cents):
    return st.integers(-max_cents, max_cents).map(
        lambda cents: Decimal(cents).scaleb(-2)
    )


@settings(max_examples=20, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.tuples(amount_strategy(10**13), amount_strategy(10**22)),
        min_size=1,
        max_size=30,
    )
)
@example([(Decimal("1234496.00"), Decimal("10000000.00"))])
@example([(Decimal("123449999999999999999.99"), Decimal("1000000000000000000000.00"))])
@example([(Decimal(sign * 2000250), Decimal(15000000)) for sign in (1, -1)])
def test_percent_is_rounded_once_and_half_away_from_zero(spark, cases):
    assert evaluate(spark, percent, *cases) == [exact_percent(*case) for case in cases]


def test_rounding_to_whole_vnd(spark):
    cases = [(Decimal(text),) for text in ("0.50", "-0.50", "1.49", "2.50")] + [(None,)]
    assert evaluate(spark, whole_vnd, *cases) == [1, -1, 1, 3, None]
    assert evaluate(spark, lambda amount: to_money(amount, 0), *cases) == [
        1,
        -1,
        1,
        3,
        None,
    ]


def test_add_totals_treats_null_as_zero(spark):
    assert evaluate(spark, add_totals, (1, 2), (None, 2), (None, None)) == [3, 2, 0]


@pytest.mark.parametrize(
    "foreign", [{"USD": 25000.5}, {"USD": -1}, {"VND": 2}, {"USD": "1"}]
)
def test_invalid_rates_are_rejected(foreign):
    with pytest.raises(ValueError):
        Rates(foreign, fallback=1)


def test_label_treats_null_as_empty_string(spark):
    cases = {("III.", 4): "III.4", ("III.", None): "III.", (None, None): ""}
    assert evaluate(spark, label, *cases) == list(cases.values())


def test_like_name_treats_only_percent_and_underscore_as_wildcards(spark):
    cases = {
        ("a 100\nx b", "100% b"): True,
        ("a\U0001f3e6b", "a_b"): True,
        ("ab", "a_b"): False,
        ("x\\", "\\"): True,
        ("a%", "a\\%"): False,
        ("a", "[a]"): False,
        ("abc", "a.c"): False,
        ("LTD", "Ltd"): False,
        (None, "%"): None,
        ("a", None): None,
    }
    assert evaluate(spark, like_name, *cases) == list(cases.values())


def test_loose_code_normalizes_only_ascii_case_and_trailing_spaces(spark):
    cases = {
        "usd  ": "USD",
        " eur": " EUR",
        "vnđ": "VNđ",
        "usd\t": "USD\t",
        " ": "",
        None: None,
    }
    assert evaluate(spark, loose_code, *zip(cases)) == list(cases.values())


def test_parse_date_accepts_only_valid_iso_dates(spark):
    invalid_dates = [
        "2023-02-29",
        "2024-2-29",
        "2024-02-29\n",
        "0000-01-01",
        "2024-02-29 00:00",
        "",
        None,
    ]
    cases = {"2024-02-29": date(2024, 2, 29)} | dict.fromkeys(invalid_dates)
    assert evaluate(spark, parse_date, *zip(cases)) == list(cases.values())


def test_month_end_handles_year_boundaries_and_leap_years():
    month_ends = [month_end("2024-01-15", months) for months in (-1, 0, 1, 13)]
    assert month_ends == [
        date(2023, 12, 31),
        date(2024, 1, 31),
        date(2024, 2, 29),
        date(2025, 2, 28),
    ]


WIDE_RANGE_DATES = [
    "0001-01-01",
    *(str(date(2023, 11, 1) + timedelta(n)) for n in range(70)),
    "9999-12-31",
]


@pytest.mark.parametrize(
    ("calendar", "dates"),
    [
        (
            DailyCalendar("2024-02-28", "2024-03-01"),
            ["2024-02-28", "2024-02-29", "2024-03-01"],
        ),
        (
            MonthEndCalendar("2023-11-05", "2024-01-01"),
            ["2023-11-30", "2023-12-31", "2024-01-31"],
        ),
        (
            CustomCalendar(["2024-03-05", "2023-12-31", "2024-03-05"]),
            ["2023-12-31", "2024-03-05"],
        ),
        (CustomCalendar(WIDE_RANGE_DATES), WIDE_RANGE_DATES),
    ],
)
def test_date_maps_to_slot_of_next_report_date(spark, calendar, dates):
    dates = [date.fromisoformat(text) for text in dates]
    days = [date(2023, 10, 25) + timedelta(offset) for offset in range(140)]
    assert evaluate(spark, calendar.slot_of, *zip(days)) == [
        bisect_left(dates, d) for d in days
    ]
    assert evaluate(spark, calendar.date_of, *zip(range(len(calendar)))) == dates


def test_empty_calendars_are_rejected():
    with pytest.raises(ValueError):
        DailyCalendar("2024-01-02", "2024-01-01")
    with pytest.raises(ValueError):
        CustomCalendar([])
