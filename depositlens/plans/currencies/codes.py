"""Currency codes in use and deposit totals per currency."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from depositlens.defaults import CLOSING_DATE
from depositlens.functions.dates import DateLike, is_active
from depositlens.functions.money import (
    AMOUNT_TYPE,
    REPORT_RATES,
    Rates,
    percent,
    sum_money,
    wide,
)
from depositlens.functions.text import loose_code
from depositlens.operators.joins import join_aggregates_or_zero
from depositlens.operators.rows import append, create_literal_df
from depositlens.operators.snapshots import latest, filter_as_of
from depositlens.operators.totals import grand_total, pct_of_window_total
from depositlens.plans.book import DEMAND, BALANCE_KEY, contracts, holdings
from depositlens.sources.tables import Source, open_tables


def currencies_in_use(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Return the distinct currency codes of each product, without normalising them."""
    tables = open_tables(spark, data_dir)
    demand_df = tables.ledger.withColumn("product", lit(DEMAND))
    return append(demand_df, contracts(tables)).select("product", "currency").distinct()


def listed_currency_totals(
    spark: SparkSession,
    data_dir: Source,
    as_of: DateLike = CLOSING_DATE,
    rates: Rates = REPORT_RATES,
) -> DataFrame:
    """Return each listed currency with its exchange rate and total holdings."""
    rates_df = create_literal_df(
        spark, ["currency", "vnd_rate"], list(rates.listed.items())
    )
    return join_aggregates_or_zero(
        rates_df.withColumn("vnd_rate", col("vnd_rate").cast(AMOUNT_TYPE)),
        holdings(open_tables(spark, data_dir), {"amount": as_of}),
        ["currency"],
        {"holding_count": count("*"), "units": sum_money("amount")},
    ).withColumn("amount_vnd", wide(rates.to_vnd("units")))


def contract_currency_shares(
    spark: SparkSession,
    data_dir: Source,
    as_of: DateLike = CLOSING_DATE,
    rates: Rates = REPORT_RATES,
) -> DataFrame:
    """Return active contract totals by product and currency, with their share of section II."""
    totals_df = (
        contracts(open_tables(spark, data_dir))
        .where(is_active(as_of))
        .groupBy("product", "currency")
        .agg(sum_money(rates.to_vnd("amount")).alias("amount_vnd"))
    )
    with_section_total_df = totals_df.withColumn(
        "section_vnd", grand_total(totals_df, "amount_vnd")
    )
    return with_section_total_df.withColumn(
        "section_pct", percent("amount_vnd", "section_vnd")
    )


def fallback_rate_impact(
    spark: SparkSession,
    data_dir: Source,
    as_of: DateLike = CLOSING_DATE,
    rates: Rates = REPORT_RATES,
) -> DataFrame:
    """Value unlisted currencies at par and at the fallback rate, with their share of the product."""
    return (
        holdings(open_tables(spark, data_dir), {"amount": as_of})
        .groupBy("product", "currency")
        .agg(count("*").alias("holding_count"), sum_money("amount").alias("par_vnd"))
        .withColumn("fallback_vnd", wide(rates.to_vnd("par_vnd")))
        .withColumn("product_pct", pct_of_window_total("fallback_vnd", ["product"]))
        .where(~rates.lists())
    )


def loose_currency_totals(
    spark: SparkSession,
    data_dir: Source,
    as_of: DateLike = CLOSING_DATE,
    rates: Rates = REPORT_RATES,
) -> DataFrame:
    """Sum demand deposits by currency, ignoring case and trailing spaces in currency codes.

    Many database collations compare strings this way, and so report one balance where this
    library's exact matching reports several.
    """
    ledger_df = open_tables(spark, data_dir).ledger.withColumn(
        "currency", loose_code("currency")
    )
    return (
        latest(filter_as_of(ledger_df, as_of), BALANCE_KEY)
        .groupBy("currency")
        .agg(count("*").alias("pair_count"), sum_money("balance").alias("balance_sum"))
        .withColumn("amount_vnd", wide(rates.to_vnd("balance_sum")))
    )
