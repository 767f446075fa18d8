"""Customer records joined with their types, contracts and balances.

Unless stated otherwise, each job keeps every record, including duplicates and unmatched records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, get, lit, size

from depositlens.defaults import CLOSING_DATE
from depositlens.functions.dates import DateLike, is_active
from depositlens.functions.money import (
    REPORT_RATES,
    Rates,
    add_totals,
    or_zero,
    sum_money,
)
from depositlens.functions.text import like_name
from depositlens.operators.joins import (
    left_join_many,
    skew_safe_join,
    join_aggregates_or_zero,
)
from depositlens.operators.matching import with_matching_names
from depositlens.plans.book import (
    CONTRACT_PRODUCTS,
    INDIVIDUAL,
    get_account_holders,
    compute_account_values,
    get_balances_as_of,
    contracts,
)
from depositlens.sources.tables import Source, open_tables

_CUSTOMER_RECORD_KEY = ("customer_id", "account_id")


def individual_customers(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Return the section IV customer records, whose `customer_kind` exactly matches `INDIVIDUAL`."""
    return open_tables(spark, data_dir).customers.where(
        col("customer_kind") == INDIVIDUAL
    )


def customers_with_type(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Return every customer record with the number and name of its enterprise type, if any."""
    tables = open_tables(spark, data_dir)
    return skew_safe_join(
        tables.customers.select(*_CUSTOMER_RECORD_KEY, "type_code"),
        tables.types,
        ["type_code"],
    )


def customers_named_after_type(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Return records with a listed type, flagging whether the customer name contains its name."""
    tables = open_tables(spark, data_dir)
    return skew_safe_join(
        tables.customers, tables.types, ["type_code"], "inner"
    ).select(
        *_CUSTOMER_RECORD_KEY,
        "type_code",
        like_name("customer_name", "type_name").alias("names_its_type"),
    )


def type_suggestions(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Find enterprise type names in customer names, to suggest missing types and flag wrong ones.

    `best_name` is the longest match, and `agrees` is true if it is the name of the record's type.
    """
    tables = open_tables(spark, data_dir)
    matched_df = with_matching_names(
        tables.customers, "customer_name", tables.types[["type_name"]]
    )
    suggestions_df = matched_df.select(
        *_CUSTOMER_RECORD_KEY,
        "type_code",
        size("matching_names").cast("bigint").alias("match_count"),
        get("matching_names", 0).alias("best_name"),
    )
    type_lookup_df = tables.types.select(
        "type_code", col("type_name").alias("best_name"), lit(True).alias("agrees")
    )
    joined_df = skew_safe_join(
        suggestions_df, type_lookup_df.distinct(), ["type_code", "best_name"]
    )
    return joined_df.fillna({"agrees": False})


def customers_with_contracts(
    spark: SparkSession, data_dir: Source, as_of: DateLike = CLOSING_DATE
) -> DataFrame:
    """Left join every customer record to its active term contracts."""
    tables = open_tables(spark, data_dir)
    active_df = tables.term.where(is_active(as_of)).drop("start_date")
    return left_join_many(
        tables.customers.select(*_CUSTOMER_RECORD_KEY, "type_code"),
        active_df,
        ["customer_id"],
    )


def customers_with_balance(
    spark: SparkSession,
    data_dir: Source,
    as_of: DateLike = CLOSING_DATE,
    rates: Rates = REPORT_RATES,
) -> DataFrame:
    """Return every customer record with its payment account balance on `as_of`, in VND."""
    tables = open_tables(spark, data_dir)
    accounts_df = compute_account_values(tables, as_of, rates)
    return skew_safe_join(
        tables.customers.select(*_CUSTOMER_RECORD_KEY), accounts_df, ["account_id"]
    ).withColumns({name: or_zero(name) for name in ("currency_count", "demand_vnd")})


def customers_with_savings(
    spark: SparkSession,
    data_dir: Source,
    as_of: DateLike = CLOSING_DATE,
    rates: Rates = REPORT_RATES,
) -> DataFrame:
    """Return every customer record with its active savings in VND, or 0 if it has none."""
    tables = open_tables(spark, data_dir)
    return join_aggregates_or_zero(
        tables.customers.select(*_CUSTOMER_RECORD_KEY, "customer_kind"),
        tables.savings.where(is_active(as_of)),
        ["customer_id"],
        {"savings_vnd": sum_money(rates.to_vnd("amount"))},
    )


def individual_totals(
    spark: SparkSession,
    data_dir: Source,
    as_of: DateLike = CLOSING_DATE,
    rates: Rates = REPORT_RATES,
) -> DataFrame:
    """Return each individual record's contribution to section IV: savings plus account balances."""
    customer_savings_df = customers_with_savings(spark, data_dir, as_of, rates)
    accounts_df = compute_account_values(open_tables(spark, data_dir), as_of, rates)
    individuals_df = customer_savings_df.where(col("customer_kind") == INDIVIDUAL)
    return skew_safe_join(individuals_df, accounts_df, ["account_id"]).select(
        *_CUSTOMER_RECORD_KEY,
        "savings_vnd",
        "demand_vnd",
        add_totals("savings_vnd", "demand_vnd").alias("total_vnd"),
    )


def same_currency_holdings(
    spark: SparkSession, data_dir: Source, as_of: DateLike = CLOSING_DATE
) -> DataFrame:
    """Return each demand balance with its holder's savings and term totals in the same currency.

    Customer records are deduplicated, and records without a balance are dropped.
    """
    tables = open_tables(spark, data_dir)
    holders_df = get_account_holders(tables.customers)
    balances_df = get_balances_as_of(tables, as_of)
    return join_aggregates_or_zero(
        skew_safe_join(holders_df, balances_df.drop("txn_ts"), ["account_id"], "inner"),
        contracts(tables).where(is_active(as_of)),
        ["customer_id", "currency"],
        {
            f"{p}_amount": sum_money("amount", col("product") == p)
            for p in CONTRACT_PRODUCTS
        },
    )
