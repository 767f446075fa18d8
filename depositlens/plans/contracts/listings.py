"""Contract listings and aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    datediff,
    explode,
    lit,
    sequence,
    when,
)

from depositlens.defaults import CLOSING_DATE, OPENING_DATE
from depositlens.functions.columns import first_true_index, named
from depositlens.functions.dates import (
    DateLike,
    date_literal,
    is_active,
    is_active_on_any,
    is_ever_active,
    period,
)
from depositlens.functions.money import REPORT_RATES, Rates, add_totals, sum_money, wide
from depositlens.operators.joins import join_aggregates_or_zero
from depositlens.operators.windows import SlicedWindow
from depositlens.plans.book import (
    CONTRACT_PRODUCTS,
    build_contract_products,
    contracts,
    sum_domestic_and_foreign,
)
from depositlens.sources.tables import Source, open_tables

# Inclusive upper bounds of remaining-term buckets 1 to 5, in days.
MATURITY_BUCKET_LIMITS = (7, 30, 90, 180, 365)


def contract_register(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Return the union of all savings and term contracts, unchanged and tagged by product."""
    return contracts(open_tables(spark, data_dir))


def contracts_active_at(
    spark: SparkSession, data_dir: Source, as_of: DateLike = CLOSING_DATE
) -> DataFrame:
    """Return the savings and term contracts active on `as_of`, unchanged."""
    return contracts(open_tables(spark, data_dir)).where(is_active(as_of))


def listed_foreign_contracts(
    spark: SparkSession, data_dir: Source, rates: Rates = REPORT_RATES
) -> DataFrame:
    """Return the contracts in listed foreign currencies, which a rate change would revalue."""
    return contracts(open_tables(spark, data_dir)).where(
        col("currency").isin(*rates.foreign)
    )


def contract_terms(
    spark: SparkSession, data_dir: Source, rates: Rates = REPORT_RATES
) -> DataFrame:
    """Return each contract's agreed term in days and its value in VND."""
    return contracts(open_tables(spark, data_dir)).select(
        "product",
        "contract_id",
        datediff("maturity_date", "start_date").alias("term_days"),
        wide(rates.to_vnd("amount")).alias("amount_vnd"),
    )


def contract_status(
    spark: SparkSession, data_dir: Source, as_of: DateLike = CLOSING_DATE
) -> DataFrame:
    """Return each contract's status on `as_of`: active, or the reason it is inactive."""
    status = (
        when(is_ever_active().isNull(), "undated")
        .when(~is_ever_active(), "never_active")
        .when(is_active(as_of), "active")
        .when(col("start_date") > date_literal(as_of), "not_started")
        .otherwise("matured")
    )
    contracts_df = contracts(open_tables(spark, data_dir))
    return contracts_df.select("product", "contract_id", status.alias("status"))


def active_contracts(
    spark: SparkSession,
    data_dir: Source,
    opening: DateLike = OPENING_DATE,
    closing: DateLike = CLOSING_DATE,
    rates: Rates = REPORT_RATES,
) -> DataFrame:
    """Return the section II contracts: those active on either report date, valued in VND."""
    dates = period(opening, closing)
    return (
        contracts(open_tables(spark, data_dir))
        .where(is_active_on_any(dates.values()))
        .select(
            "product",
            "contract_id",
            "customer_id",
            "currency",
            wide(rates.to_vnd("amount")).alias("amount_vnd"),
            *(is_active(day).alias(f"at_{name}") for name, day in dates.items()),
        )
    )


def contract_totals_by_customer(
    spark: SparkSession,
    data_dir: Source,
    as_of: DateLike = CLOSING_DATE,
    rates: Rates = REPORT_RATES,
) -> DataFrame:
    """Aggregate active contracts by customer, in VND. Null customer IDs form one group."""
    return (
        contracts_active_at(spark, data_dir, as_of)
        .groupBy("customer_id")
        .agg(
            count("*").alias("contract_count"),
            sum_money(rates.to_vnd("amount")).alias("amount_vnd"),
        )
    )


def contract_totals_by_currency(
    spark: SparkSession,
    data_dir: Source,
    as_of: DateLike = CLOSING_DATE,
    rates: Rates = REPORT_RATES,
) -> DataFrame:
    """Break down section II by currency into savings, term and combined totals, in VND."""
    amount_vnd = rates.to_vnd("amount")
    product_totals = {
        f"{p}_vnd": sum_money(amount_vnd, col("product") == p)
        for p in CONTRACT_PRODUCTS
    }
    active_df = contracts_active_at(spark, data_dir, as_of)
    return active_df.groupBy("currency").agg(
        *named(product_totals), sum_money(amount_vnd).alias("total_vnd")
    )


def maturity_ladder(
    spark: SparkSession,
    data_dir: Source,
    as_of: DateLike = CLOSING_DATE,
    rates: Rates = REPORT_RATES,
) -> DataFrame:
    """Aggregate active contracts by product and remaining term, using `MATURITY_BUCKET_LIMITS`."""
    days_to_maturity = datediff("maturity_date", date_literal(as_of))
    bucketed_df = contracts_active_at(spark, data_dir, as_of).withColumn(
        "bucket_no",
        first_true_index(
            [days_to_maturity <= limit for limit in MATURITY_BUCKET_LIMITS]
        ),
    )
    bucket_numbers = sequence(lit(1), lit(len(MATURITY_BUCKET_LIMITS) + 1))
    ladder_df = join_aggregates_or_zero(
        build_contract_products(spark).withColumn("bucket_no", explode(bucket_numbers)),
        bucketed_df,
        ["product", "bucket_no"],
        {"contract_count": count("*"), **sum_domestic_and_foreign("amount", rates)},
    )
    amount_due = F.sum(add_totals("vnd_amount", "foreign_amount"))
    return ladder_df.withColumn(
        "due_by_then",
        wide(amount_due.over(Window.partitionBy("product").orderBy("bucket_no"))),
    )


def monetary_unit_sample(
    spark: SparkSession,
    data_dir: Source,
    as_of: DateLike = CLOSING_DATE,
    interval_vnd: int = 1_000_000_000,
    rates: Rates = REPORT_RATES,
) -> DataFrame:
    """Draw a deterministic monetary unit sample of the section II contracts for auditing.

    Positive amounts are accumulated in order of product (savings first) and contract ID. A contract
    gets one hit for every multiple of `interval_vnd` within its range of the running total.
    """
    population_df = (
        contracts_active_at(spark, data_dir, as_of)
        .where(col("amount") > 0)
        .select(
            "product", "contract_id", wide(rates.to_vnd("amount")).alias("amount_vnd")
        )
    )
    window = SlicedWindow(population_df, [], ["product", "contract_id"])
    running_total = col("running_vnd")
    hits_after, hits_before = (
        call_function("div", position, lit(interval_vnd))
        for position in (running_total, running_total - col("amount_vnd"))
    )
    return (
        window.running_sum(population_df, "amount_vnd", "running_vnd")
        .withColumn("hit_count", hits_after - hits_before)
        .where(col("hit_count") > 0)
    )
