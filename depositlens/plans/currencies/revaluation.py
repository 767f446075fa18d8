"""Revalue deposits at dated FX quotes instead of the report's fixed rates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, struct, when

from depositlens.defaults import CLOSING_DATE, OPENING_DATE
from depositlens.functions.dates import DateLike, date_literal, period
from depositlens.functions.money import (
    AMOUNT_TYPE,
    HOME_CURRENCY,
    REPORT_RATES,
    Rates,
    sum_money,
    wide,
)
from depositlens.operators.joins import skew_safe_join
from depositlens.operators.rows import append
from depositlens.plans.book import contracts, holdings
from depositlens.sources.scratch import materialize
from depositlens.sources.tables import Source, open_tables


def _clean_fx_quotes(quotes_df: DataFrame) -> DataFrame:
    """Return dated, positive foreign currency quotes as `quote` structs; the max is the latest."""
    is_valid = (
        (col("currency") != HOME_CURRENCY)
        & col("rate_date").isNotNull()
        & (col("vnd_rate") > 0)
    )
    quote = struct("rate_date", "quote_id", "vnd_rate")
    return quotes_df.where(is_valid).select(
        "currency", "rate_date", quote.alias("quote")
    )


def dated_rate_revaluation(
    spark: SparkSession,
    data_dir: Source,
    opening: DateLike = OPENING_DATE,
    closing: DateLike = CLOSING_DATE,
    rates: Rates = REPORT_RATES,
) -> DataFrame:
    """Value each currency at each date's as-of rate; split the change into volume and rate effects.

    A currency with no quote on or before a date falls back to its fixed rate.
    """
    tables = open_tables(spark, data_dir)
    dates = period(opening, closing)
    units_df = (
        holdings(tables, dates)
        .groupBy("currency")
        .agg(*(sum_money(name).alias(f"{name}_units") for name in dates))
    )
    latest_quote_aggs = (
        F.max(when(col("rate_date") <= date_literal(day), col("quote"))).alias(name)
        for name, day in dates.items()
    )
    latest_quotes_df = (
        _clean_fx_quotes(tables.quotes).groupBy("currency").agg(*latest_quote_aggs)
    )
    valued_df = skew_safe_join(units_df, latest_quotes_df, ["currency"]).select(
        *units_df.columns,
        *(
            coalesce(f"{n}.vnd_rate", rates.of()).cast(AMOUNT_TYPE).alias(f"{n}_rate")
            for n in dates
        ),
    )
    effects = {
        "volume_effect": (valued_df.closing_units - valued_df.opening_units)
        * valued_df.opening_rate,
        "rate_effect": valued_df.closing_units
        * (valued_df.closing_rate - valued_df.opening_rate),
    }
    return valued_df.withColumns(
        {name: effect.cast("decimal(38,4)") for name, effect in effects.items()}
    )


def contracts_at_historical_rates(
    spark: SparkSession, data_dir: Source, rates: Rates = REPORT_RATES
) -> DataFrame:
    """Value every contract in VND at the rate effective on its start date.

    A contract with no quote on or before that date falls back to its currency's fixed rate.
    """
    tables = open_tables(spark, data_dir)
    join_key = ["currency", "start_date"]
    contracts_df = contracts(tables)

    # Run the as-of lookup on distinct (currency, date) pairs, which are few at any contract volume.
    # Once materialized, the result has a known size, so the contracts need no shuffle to join it.
    quotes_df = _clean_fx_quotes(tables.quotes).withColumnRenamed(
        "rate_date", "start_date"
    )
    as_of_window = Window.partitionBy("currency").orderBy("start_date")
    effective_rates_df = (
        append(contracts_df.select(join_key).dropna().distinct(), quotes_df)
        .groupBy(join_key)
        .agg(F.max("quote").alias("quote"))
        .withColumn("quote", F.max("quote").over(as_of_window))
        .where(col("quote").isNotNull())
    )
    rate = coalesce("quote.vnd_rate", rates.of()).cast(AMOUNT_TYPE)
    return skew_safe_join(
        contracts_df, materialize(effective_rates_df, "rates-in-force"), join_key
    ).select(
        "product",
        "contract_id",
        "currency",
        "quote.rate_date",
        rate.alias("used_rate"),
        wide(col("amount") * rate).alias("amount_vnd"),
    )
