"""Updates to stored working copies. The source tables are never modified."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lit, when

from depositlens.defaults import CLOSING_DATE, OPENING_DATE
from depositlens.functions.dates import DateLike, date_literal, is_active
from depositlens.functions.money import (
    HOME_CURRENCY,
    REPORT_RATES,
    WIDE_AMOUNT_TYPE,
    Rates,
    sum_money,
)
from depositlens.operators.updates import (
    update_from_aggregates,
    update_from_name_match,
    update_where,
)
from depositlens.plans.book import ORGANISATION, is_individual, with_type_count
from depositlens.plans.customers.records import customers_with_savings
from depositlens.sources.schemas import CONTRACTS
from depositlens.sources.store import StoredTable, resolve_store_dir
from depositlens.sources.tables import Source, open_tables


def open_restated_contracts(spark: SparkSession, store_dir: str) -> StoredTable:
    """Open the working copy of the term contracts."""
    schema = {**CONTRACTS, "amount": WIDE_AMOUNT_TYPE, "was_updated": "boolean"}
    return StoredTable(spark, f"{store_dir}/restated_term_deposits", schema)


def restate_in_vnd(contracts_df: DataFrame, as_of: DateLike, rates: Rates) -> DataFrame:
    """Convert active contracts in supported foreign currencies to VND, and set `was_updated`."""
    should_convert = is_active(as_of) & col("currency").isin(*rates.foreign)
    return update_where(
        contracts_df.withColumn("was_updated", coalesce(should_convert, lit(False))),
        col("was_updated"),
        {"currency": lit(HOME_CURRENCY), "amount": rates.to_vnd("amount")},
    )


def restate_foreign_contracts(
    spark: SparkSession,
    data_dir: Source,
    store_dir: str | None = None,
    as_of: DateLike = CLOSING_DATE,
    rates: Rates = REPORT_RATES,
) -> DataFrame:
    """Store a copy of the term contracts with active USD and EUR contracts restated in VND."""
    working_copy = open_restated_contracts(spark, resolve_store_dir(spark, store_dir))
    working_copy.replace(
        restate_in_vnd(open_tables(spark, data_dir).term, as_of, rates)
    )
    return working_copy.read()


def customer_savings(spark: SparkSession, store_dir: str) -> StoredTable:
    """Open the table of all customer records with their savings in VND and the as-of date."""
    schema = {
        "customer_id": "string",
        "account_id": "string",
        "customer_kind": "string",
        "as_of_date": "date",
        "savings_vnd": WIDE_AMOUNT_TYPE,
    }
    return StoredTable(spark, f"{store_dir}/customer_savings", schema)


def update_individual_savings(
    table: StoredTable, savings_df: DataFrame, as_of: DateLike, rates: Rates
) -> None:
    """Recompute the stored savings of individual customers as of the given date."""
    updated_df = update_from_aggregates(
        table.read(),
        savings_df.where(is_active(as_of)),
        ["customer_id"],
        {"savings_vnd": sum_money(rates.to_vnd("amount"))},
        is_individual(),
    )
    table.replace(
        update_where(updated_df, is_individual(), {"as_of_date": date_literal(as_of)})
    )


def roll_savings_forward(
    spark: SparkSession,
    data_dir: Source,
    store_dir: str | None = None,
    opening: DateLike = OPENING_DATE,
    closing: DateLike = CLOSING_DATE,
    rates: Rates = REPORT_RATES,
) -> DataFrame:
    """Store all customers' savings as of `opening`, then roll individuals forward to `closing`."""
    table = customer_savings(spark, resolve_store_dir(spark, store_dir))
    opening_df = customers_with_savings(spark, data_dir, opening, rates)
    table.replace(opening_df.withColumn("as_of_date", date_literal(opening)))
    update_individual_savings(
        table, open_tables(spark, data_dir).savings, closing, rates
    )
    return table.read()


def retyped_customers(spark: SparkSession, store_dir: str) -> StoredTable:
    """Open the working copy of the customer records."""
    base_columns = ("customer_id", "account_id", "customer_kind", "customer_name")
    schema = dict.fromkeys(
        [*base_columns, "old_type_code", "type_code", "outcome"], "string"
    )
    return StoredTable(spark, f"{store_dir}/retyped_customers", schema)


def fill_types_from_names(customers_df: DataFrame, types_df: DataFrame) -> DataFrame:
    """Infer organisations' null or unknown type codes from their names, and set `outcome`."""
    needs_type = (col("customer_kind") == ORGANISATION) & (col("type_count") == 0)
    updated_df = update_from_name_match(
        with_type_count(customers_df, types_df).withColumn(
            "old_type_code", col("type_code")
        ),
        types_df.dropna(subset="type_code"),
        "customer_name",
        "type_name",
        {"type_code": F.min("type_code")},
        needs_type,
        default=None,
    )
    match_outcome = when(isnull("type_code"), "unmatched").otherwise("filled")
    outcome = when(needs_type, match_outcome).otherwise("kept")
    return updated_df.withColumn("outcome", outcome).drop("type_count")


def repair_enterprise_types(
    spark: SparkSession, data_dir: Source, store_dir: str | None = None
) -> DataFrame:
    """Store a copy of the customers with organisations' missing types inferred from their names.

    An organisation with a null or unknown type code is `filled` with the code of the longest type
    name contained in its own name. Ties are broken by type name and then by code, both ascending.
    Type names are LIKE patterns: % matches any text and _ matches one character. If no type name
    matches, the record is `unmatched` and its code is null. All other records are `kept`. The
    update is idempotent with respect to type codes.
    """
    tables = open_tables(spark, data_dir)
    working_copy = retyped_customers(spark, resolve_store_dir(spark, store_dir))
    working_copy.replace(fill_types_from_names(tables.customers, tables.types))
    return working_copy.read().drop("customer_name")
