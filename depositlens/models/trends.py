"""Linear balance trends per account and currency, fitted with aggregate functions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, try_divide

from depositlens.defaults import CLOSING_DATE
from depositlens.functions.calendars import MonthEndCalendar
from depositlens.functions.dates import DateLike, month_end
from depositlens.operators.timelines import build_balance_series
from depositlens.plans.book import BALANCE_KEY
from depositlens.sources.tables import Source, open_tables

_MIN_TREND_POINTS = 3


def balance_trend_forecast(
    spark: SparkSession,
    data_dir: Source,
    as_of: DateLike = CLOSING_DATE,
    months_back: int = 12,
    months_ahead: int = 6,
) -> DataFrame:
    """Fit a least-squares line to each account's month-end balances and extrapolate it.

    Sums use exact decimal arithmetic until the final division, so a constant balance of any size
    has a slope of exactly 0.
    """
    months = MonthEndCalendar(month_end(as_of, 1 - months_back), as_of)
    # Use the forecast month as the origin, so the forecast equals the intercept.
    x = col("slot") - (len(months) - 1 + months_ahead)
    y = col("balance")
    n = count(y)
    sum_x = F.sum(x)
    sum_y = F.sum(y)
    sum_xx = F.sum(x * x)
    sum_xy = F.sum(x * y)
    determinant = n * sum_xx - sum_x * sum_x

    def divide_by_determinant(numerator: Column) -> Column:
        return try_divide(numerator.cast("double"), determinant)

    return (
        build_balance_series(open_tables(spark, data_dir).ledger, BALANCE_KEY, months)
        .where(y.isNotNull())
        .groupBy(*BALANCE_KEY)
        .agg(
            n.cast("int").alias("point_count"),
            divide_by_determinant(n * sum_xy - sum_x * sum_y).alias("monthly_slope"),
            divide_by_determinant(sum_xx * sum_y - sum_x * sum_xy).alias(
                "forecast_balance"
            ),
        )
        .where(col("point_count") >= _MIN_TREND_POINTS)
    )
