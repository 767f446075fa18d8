"""Depositor totals and rankings. Each customer counts once, even if it has multiple records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, call_function, col, desc, explode, lit, when

from depositlens.defaults import CLOSING_DATE, OPENING_DATE
from depositlens.functions.columns import named
from depositlens.functions.dates import DateLike, is_active, period
from depositlens.functions.money import (
    REPORT_RATES,
    Rates,
    add_totals,
    percent,
    sum_money,
    unrounded_percent,
)
from depositlens.operators.joins import join_aggregates_or_zero
from depositlens.operators.totals import grand_total, top_n_per_group, window_total
from depositlens.operators.windows import SlicedWindow
from depositlens.plans.book import (
    contracts,
    sum_domestic_and_foreign,
    positions,
    get_customer_types,
)
from depositlens.sources.scratch import materialize
from depositlens.sources.tables import Source, open_tables


def customer_positions(
    spark: SparkSession,
    data_dir: Source,
    as_of: DateLike = CLOSING_DATE,
    rates: Rates = REPORT_RATES,
) -> DataFrame:
    """Return the single customer view: each customer's demand, savings and term deposits in VND."""
    return positions(open_tables(spark, data_dir), {"vnd": as_of}, rates)


def top_depositors(
    spark: SparkSession,
    data_dir: Source,
    as_of: DateLike = CLOSING_DATE,
    count: int = 20,
    rates: Rates = REPORT_RATES,
) -> DataFrame:
    """Return the top `count` depositors of each enterprise type, by total deposits in VND."""
    tables = open_tables(spark, data_dir)
    funded_df = positions(tables, {"vnd": as_of}, rates).where(col("total_vnd") > 0)
    candidates_df = funded_df.join(get_customer_types(tables), "customer_id")
    top_df = top_n_per_group(
        candidates_df, "type_code", [desc("total_vnd"), asc("customer_id")], count
    )
    return top_df.select("type_code", "rank_no", "customer_id", "total_vnd")


def top_movers(
    spark: SparkSession,
    data_dir: Source,
    opening: DateLike = OPENING_DATE,
    closing: DateLike = CLOSING_DATE,
    count: int = 50,
    rates: Rates = REPORT_RATES,
) -> DataFrame:
    """Return the customers whose deposits rose most and fell most between the two report dates."""
    change = col("total_closing") - col("total_opening")
    changes_df = positions(
        open_tables(spark, data_dir), period(opening, closing), rates
    ).select(
        when(change > 0, "up").when(change < 0, "down").alias("direction"),
        "customer_id",
        col("total_opening").alias("opening_vnd"),
        col("total_closing").alias("closing_vnd"),
        change.alias("change_vnd"),
    )
    sort_order = [F.abs("change_vnd").desc(), asc("customer_id")]
    top_df = top_n_per_group(
        changes_df.dropna(subset="direction"), "direction", sort_order, count
    )
    return top_df.select("direction", "rank_no", *changes_df.columns[1:])


def depositor_concentration(
    spark: SparkSession,
    data_dir: Source,
    as_of: DateLike = CLOSING_DATE,
    rates: Rates = REPORT_RATES,
) -> DataFrame:
    """Compute the exact deposit concentration curve by depositor percentile.

    Customers with a positive total are ranked in descending order and split into 100 equal buckets.
    """
    totals_df = customer_positions(spark, data_dir, as_of, rates).select(
        "total_vnd", "customer_id"
    )
    funded_df = materialize(totals_df.where(col("total_vnd") > 0), "depositor-totals")
    ranked_df = SlicedWindow(funded_df, [], funded_df.columns).row_number(
        funded_df, "rank", descending=True
    )
    depositor_count = funded_df.select(F.count("*")).scalar()
    percentile = call_function("div", (col("rank") - 1) * 100, depositor_count) + 1
    curve_df = ranked_df.groupBy(percentile.cast("int").alias("percentile_no")).agg(
        F.count("*").alias("customer_count"),
        sum_money("total_vnd").alias("amount_vnd"),
        F.min("total_vnd").alias("smallest_vnd"),
    )
    running_total = F.sum("amount_vnd").over(Window.orderBy("percentile_no"))
    return curve_df.withColumn(
        "cumulative_pct", percent(running_total, window_total("amount_vnd"))
    )


def term_deposit_shares(
    spark: SparkSession,
    data_dir: Source,
    as_of: DateLike = CLOSING_DATE,
    rates: Rates = REPORT_RATES,
) -> DataFrame:
    """Return each organisation's term deposits as a share of its type's total and the grand total."""
    tables = open_tables(spark, data_dir)
    active_df = tables.term.where(is_active(as_of))
    amount_vnd = rates.to_vnd("amount")
    customer_totals_df = active_df.groupBy("customer_id").agg(
        sum_money(amount_vnd).alias("term_vnd")
    )
    organisations_df = get_customer_types(tables).join(
        customer_totals_df, "customer_id"
    )
    # One type can hold most organisations, so join its total back to avoid a skewed window.
    with_type_totals_df = join_aggregates_or_zero(
        organisations_df,
        organisations_df,
        ["type_code"],
        {"type_total_vnd": sum_money("term_vnd")},
    )
    return with_type_totals_df.select(
        "type_code",
        "customer_id",
        "term_vnd",
        "type_total_vnd",
        unrounded_percent("term_vnd", "type_total_vnd").alias("type_pct"),
        unrounded_percent("term_vnd", grand_total(active_df, amount_vnd)).alias(
            "book_pct"
        ),
    )


def type_currency_grid(
    spark: SparkSession,
    data_dir: Source,
    as_of: DateLike = CLOSING_DATE,
    rates: Rates = REPORT_RATES,
) -> DataFrame:
    """Aggregate active term contracts by enterprise type and listed currency, zero-filling gaps."""
    tables = open_tables(spark, data_dir)
    currencies = list(rates.listed)
    customer_totals_df = (
        tables.term.where(is_active(as_of) & col("currency").isin(currencies))
        .groupBy("customer_id", "currency")
        .agg(F.count("*").alias("contracts"), F.sum("amount").alias("amount"))
    )
    type_codes_df = tables.types.select("type_code").dropna().distinct()
    return join_aggregates_or_zero(
        type_codes_df.withColumn("currency", explode(lit(currencies))),
        customer_totals_df.join(get_customer_types(tables), "customer_id"),
        ["type_code", "currency"],
        {
            "contract_count": F.sum("contracts"),
            "depositor_count": F.count("*"),
            "amount_vnd": sum_money(rates.to_vnd("amount")),
        },
    )


def foreign_currency_shares(
    spark: SparkSession,
    data_dir: Source,
    as_of: DateLike = CLOSING_DATE,
    rates: Rates = REPORT_RATES,
) -> DataFrame:
    """Return the percentage of each customer's active contract value held in foreign currency."""
    return (
        contracts(open_tables(spark, data_dir))
        .where(is_active(as_of) & col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(*named(sum_domestic_and_foreign("amount", rates)))
        .withColumn(
            "foreign_pct",
            percent("foreign_amount", add_totals("vnd_amount", "foreign_amount")),
        )
    )
