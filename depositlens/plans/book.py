"""Base deposit book datasets shared by multiple jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from depositlens.functions.columns import ColumnLike, named
from depositlens.functions.dates import (
    DateLike,
    NamedDates,
    is_active,
    is_active_on_any,
)
from depositlens.functions.money import Rates, is_home_currency, sum_money
from depositlens.operators.joins import skew_safe_join, join_aggregates_or_zero
from depositlens.operators.rows import append, create_literal_df
from depositlens.operators.snapshots import latest, build_snapshot, filter_as_of
from depositlens.sources.tables import BankTables

DEMAND = "demand"
SAVINGS = "savings"
TERM = "term"
PRODUCTS = (DEMAND, SAVINGS, TERM)
CONTRACT_PRODUCTS = (SAVINGS, TERM)

# The values of `customer_kind`.
INDIVIDUAL = "CN"
ORGANISATION = "DN"

# An account has a separate balance for each currency.
BALANCE_KEY = ("account_id", "currency")


def is_individual() -> Column:
    """Return whether the customer is an individual; false if `customer_kind` is null."""
    return col("customer_kind").eqNullSafe(INDIVIDUAL)


def sum_domestic_and_foreign(amount: ColumnLike, rates: Rates) -> dict[str, Column]:
    """Return aggregates for the VND total and the foreign currency total converted to VND."""
    return {
        "vnd_amount": sum_money(amount, is_home_currency()),
        "foreign_amount": sum_money(rates.to_vnd(amount), ~is_home_currency()),
    }


def build_contract_products(spark: SparkSession) -> DataFrame:
    """Return one row for each contract-based `product`."""
    return create_literal_df(
        spark, ["product"], [(product,) for product in CONTRACT_PRODUCTS]
    )


def contracts(
    tables: BankTables, products: Sequence[str] = CONTRACT_PRODUCTS
) -> DataFrame:
    """Union savings and term contracts, adding a `product` column to distinguish them."""
    return append(
        *(
            tables.table(f"{product}_deposits").select(
                lit(product).alias("product"), "*"
            )
            for product in products
        )
    )


def get_balances_as_of(tables: BankTables, day: DateLike) -> DataFrame:
    """Return the latest `txn_ts` and `balance` per account and currency at the end of `day`."""
    return latest(filter_as_of(tables.ledger, day), BALANCE_KEY)


def compute_account_values(
    tables: BankTables, day: DateLike, rates: Rates
) -> DataFrame:
    """Return each account's `currency_count`, `demand_vnd` and `last_txn_ts` at end of `day`."""
    return (
        get_balances_as_of(tables, day)
        .groupBy("account_id")
        .agg(
            count("*").alias("currency_count"),
            sum_money(rates.to_vnd("balance")).alias("demand_vnd"),
            F.max("txn_ts").alias("last_txn_ts"),
        )
    )


def holdings(
    tables: BankTables, dates: NamedDates, products: Sequence[str] = PRODUCTS
) -> DataFrame:
    """Return one row per demand balance or contract that exists on at least one of the dates.

    Each row has `product`, `currency` and `holder_id`, which is the account ID for a balance and
    the customer ID for a contract. Each date's column holds the amount on that date in the original
    currency, or null.
    """
    product_dfs = []
    if DEMAND in products:
        product_dfs.append(
            build_snapshot(tables.ledger, BALANCE_KEY, dates).select(
                lit(DEMAND).alias("product"),
                col("account_id").alias("holder_id"),
                "currency",
                *(col(name)["balance"].alias(name) for name in dates),
            )
        )
    if contract_products := [product for product in products if product != DEMAND]:
        amounts = {
            name: when(is_active(day), col("amount")) for name, day in dates.items()
        }
        product_dfs.append(
            contracts(tables, contract_products)
            .where(is_active_on_any(dates.values()))
            .select(
                "product",
                col("customer_id").alias("holder_id"),
                "currency",
                *named(amounts),
            )
        )
    return append(*product_dfs)


def get_account_holders(customers_df: DataFrame) -> DataFrame:
    """Return the distinct non-null (`customer_id`, `account_id`) pairs."""
    return customers_df.select("customer_id", "account_id").dropna().distinct()


def with_type_count(customers_df: DataFrame, types_df: DataFrame) -> DataFrame:
    """Add `type_count`, the number of enterprise types that match the record's `type_code`."""
    return join_aggregates_or_zero(
        customers_df, types_df, ["type_code"], {"type_count": count("*")}
    )


def get_customer_types(tables: BankTables) -> DataFrame:
    """Return distinct non-null (`type_code`, `customer_id`) pairs for codes in the types table."""
    customer_types_df = tables.customers.select("type_code", "customer_id").dropna()
    return customer_types_df.join(tables.types, "type_code", "left_semi").distinct()


def positions(tables: BankTables, dates: NamedDates, rates: Rates) -> DataFrame:
    """Return one row per known customer, with its `account_count` and balances in VND.

    For a date named `x`, the amount columns are `demand_x`, `savings_x`, `term_x` and `total_x`. A
    joint account counts in full for each holder, and duplicate customer records count once.
    """
    vnd_amounts = {name: rates.to_vnd(name) for name in dates}
    account_balances_df = (
        holdings(tables, dates, [DEMAND])
        .groupBy(col("holder_id").alias("account_id"))
        .agg(*(F.sum(amount).alias(name) for name, amount in vnd_amounts.items()))
    )
    customer_accounts_df = tables.customers.select(
        "customer_id", "account_id"
    ).distinct()
    demand_df = skew_safe_join(
        customer_accounts_df, account_balances_df, ["account_id"]
    ).withColumn("product", lit(DEMAND))
    contracts_df = holdings(tables, dates, CONTRACT_PRODUCTS).select(
        col("holder_id").alias("customer_id"), "product", *named(vnd_amounts)
    )

    amounts = {}
    for name in dates:
        amounts |= {
            f"{p}_{name}": sum_money(name, col("product") == p) for p in PRODUCTS
        }
        amounts[f"total_{name}"] = sum_money(name)
    # Demand rows come only from the customers table, so having one identifies a known customer.
    is_known = F.max(col("product") == DEMAND).alias("is_known")
    return (
        append(demand_df, contracts_df)
        .where(col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(is_known, count("account_id").alias("account_count"), *named(amounts))
        .where("is_known")
        .drop("is_known")
    )
