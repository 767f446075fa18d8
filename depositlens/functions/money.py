"""Exact decimal arithmetic: conversion to VND, sums, rounding and percentages."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from decimal import Decimal
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    lit,
    raise_error,
    try_divide,
    try_mod,
    when,
)

from depositlens.functions.columns import ColumnLike, as_column

HOME_CURRENCY = "VND"

# A single balance or report figure, and a sum of any number of them.
AMOUNT_TYPE = "decimal(18,2)"
WIDE_AMOUNT_TYPE = "decimal(38,2)"


@dataclass(frozen=True)
class Rates:
    """VND per unit of each listed foreign currency, and of any other or missing currency."""

    foreign: Mapping[str, int | Decimal]
    fallback: int | Decimal

    def __post_init__(self) -> None:
        if HOME_CURRENCY in self.foreign:
            raise ValueError(f"{HOME_CURRENCY} always has the rate 1")
        for rate in (*self.foreign.values(), self.fallback):
            # A float would turn every sum that it enters into an inexact one.
            if (
                not isinstance(rate, int | Decimal)
                or not Decimal(rate).is_finite()
                or rate < 0
            ):
                raise ValueError(
                    f"a rate must be an int or a Decimal of at least 0, got {rate!r}"
                )

    @property
    def listed(self) -> dict[str, int | Decimal]:
        """The rate of every listed currency, VND first."""
        return {HOME_CURRENCY: 1, **self.foreign}

    def lists(self, currency: ColumnLike = "currency") -> Column:
        """Whether the code is exactly that of a listed currency; false for null."""
        return coalesce(as_column(currency).isin(*self.listed), lit(False))

    def of(self, currency: ColumnLike = "currency") -> Column:
        """The rate for a currency code."""
        code = as_column(currency)
        rate = when(code == HOME_CURRENCY, 1)
        for name, value in self.foreign.items():
            rate = rate.when(code == name, value)
        return rate.otherwise(self.fallback)

    def to_vnd(self, amount: ColumnLike, currency: ColumnLike = "currency") -> Column:
        """The amount in VND, unrounded. A null amount stays null."""
        return as_column(amount) * self.of(currency)


# The report's fixed exchange rates.
REPORT_RATES = Rates(foreign={"USD": 25000, "EUR": 33000}, fallback=20000)


def is_home_currency(currency: ColumnLike = "currency") -> Column:
    """Whether the code is exactly VND. Every other code, and null, is foreign."""
    return as_column(currency).eqNullSafe(HOME_CURRENCY)


def or_zero(value: ColumnLike) -> Column:
    """The value, or 0 where it is null."""
    return coalesce(value, lit(0))


def add_totals(*totals: ColumnLike) -> Column:
    """The sum of several totals, any of which may be missing."""
    return reduce(add, map(or_zero, totals))


def wide(amount: ColumnLike) -> Column:
    """The amount with two decimals and room for any total."""
    return as_column(amount).cast(WIDE_AMOUNT_TYPE)


def sum_where(amount: ColumnLike, where: Column | None = None) -> Column:
    """Aggregate: the unrounded sum of the amounts that meet `where`; null if there are none."""
    return F.sum(amount if where is None else when(where, as_column(amount)))


def sum_money(amount: ColumnLike, where: Column | None = None) -> Column:
    """Aggregate: like `sum_where`, but with two decimals, and 0 if there are no amounts."""
    return wide(or_zero(sum_where(amount, where)))


def to_money(amount: ColumnLike, scale: int = 2) -> Column:
    """The amount in 18 digits, rounded half away from zero.

    An amount that does not fit fails the job, whether or not the session is in ANSI mode.
    """
    amount = as_column(amount)
    fitted = amount.try_cast(f"decimal(18,{scale})")
    message = concat(lit("amount overflows 18 digits: "), amount.cast("string"))
    return coalesce(fitted, when(amount.isNotNull(), raise_error(message)))


def whole_vnd(amount: ColumnLike) -> Column:
    """The amount rounded half away from zero to whole VND."""
    return wide(F.round(amount, 0))


def safe_divide(dividend: ColumnLike, divisor: ColumnLike) -> Column:
    """The quotient with two decimals, rounded half away from zero; null if the divisor is 0.

    The quotient of wide decimals comes rounded at the sixth place, and rounding that again can
    turn 12.3449996 into 12.35. Taking off the remainder first makes the division exact.
    """
    scaled = wide(dividend) * 1000
    divisor = wide(divisor)
    thousandths = try_divide(scaled - try_mod(scaled, divisor), divisor)
    return (thousandths / 1000).cast(AMOUNT_TYPE)


def percent(part: ColumnLike, whole: ColumnLike) -> Column:
    """`part` as a percentage of `whole`, rounded like `quotient`; null if `whole` is 0."""
    return safe_divide(wide(part) * 100, whole)


def unrounded_percent(part: ColumnLike, whole: ColumnLike) -> Column:
    """`part` as a floating-point percentage of `whole`, for shares too small for two decimals."""
    return try_divide(
        as_column(part).cast("double") * 100, as_column(whole).cast("double")
    )
