"""Data quality checks for input rows that the report would drop, misprice or miscount."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_distinct,
    explode,
    struct,
    when,
    year,
)

from depositlens.functions.dates import is_ever_active, month_start
from depositlens.functions.money import REPORT_RATES, Rates, or_zero
from depositlens.operators.joins import skew_safe_join, join_aggregates_or_zero
from depositlens.plans.book import contracts, is_individual, with_type_count
from depositlens.sources.schemas import CONTRACTS, LEDGER_SCHEMA
from depositlens.sources.store import StoredTable, resolve_store_dir
from depositlens.sources.tables import Source, open_tables

# Source systems use a date in 1900 as a placeholder for an unknown timestamp.
_MIN_VALID_YEAR = 1901


def _open_validated_ledger(spark: SparkSession, store_dir: str) -> StoredTable:
    schema = {**LEDGER_SCHEMA, "outcome": "string", "verdict": "string"}
    return StoredTable(
        spark, f"{store_dir}/ledger", schema, partition_by=["outcome", "verdict"]
    )


def read_valid_ledger(spark: SparkSession, store_dir: str) -> DataFrame:
    """Return the ledger rows that passed the last validation, unchanged."""
    validated_df = _open_validated_ledger(spark, store_dir).read()
    return validated_df.where(col("outcome") == "usable").select(*LEDGER_SCHEMA)


def read_quarantined_ledger(spark: SparkSession, store_dir: str) -> DataFrame:
    """Return the ledger rows that failed the last validation, unchanged, with their `verdict`."""
    validated_df = _open_validated_ledger(spark, store_dir).read()
    return validated_df.where(col("outcome") == "quarantined").drop("outcome")


def faulty_contracts(spark: SparkSession, store_dir: str) -> StoredTable:
    """Open the table of contracts that failed the last validation, with one row per `fault`."""
    schema = {"product": "string", **CONTRACTS, "fault": "string"}
    return StoredTable(spark, f"{store_dir}/faulty_contracts", schema)


def ledger_validation(
    spark: SparkSession, data_dir: Source, store_dir: str | None = None
) -> DataFrame:
    """Split the ledger into usable and quarantined rows, and count rows by load month and verdict.

    Both outputs are written in one pass and atomically replace those of the previous run.
    """
    txn_ts = col("txn_ts")
    currency = col("currency")
    verdict = (
        when(col("account_id").isNull(), "no_account")
        .when(txn_ts.isNull() | (year(txn_ts) < _MIN_VALID_YEAR), "no_time")
        .when(currency.isNull() | ~currency.rlike(r"\A[A-Z]{3}\z"), "bad_currency")
        .when(col("balance").isNull(), "no_balance")
        .otherwise("ok")
    )
    outcome = when(col("verdict") == "ok", "usable").otherwise("quarantined")
    ledger_df = open_tables(spark, data_dir).ledger

    validated_table = _open_validated_ledger(spark, resolve_store_dir(spark, store_dir))
    validated_table.replace(
        ledger_df.withColumn("verdict", verdict).withColumn("outcome", outcome)
    )
    return (
        validated_table.read()
        .groupBy(month_start("loaded_ts").alias("load_month"), "verdict")
        .agg(
            count("*").alias("row_count"),
            count_distinct("account_id").alias("account_count"),
        )
    )


def contract_validation(
    spark: SparkSession,
    data_dir: Source,
    store_dir: str | None = None,
    rates: Rates = REPORT_RATES,
) -> DataFrame:
    """Store and return the contracts that the report would drop, misprice or fail to attribute."""
    tables = open_tables(spark, data_dir)
    owner_aggs = {"owners": count("*")}
    contracts_df = join_aggregates_or_zero(
        contracts(tables), tables.customers, ["customer_id"], owner_aggs
    )
    violation = _explode_violations(
        {
            "no_customer": col("owners") == 0,
            "unlisted_currency": ~rates.lists(),
            "bad_amount": or_zero("amount") <= 0,
            "no_date": is_ever_active().isNull(),
            "never_active": ~is_ever_active(),
        }
    )
    violations_table = faulty_contracts(spark, resolve_store_dir(spark, store_dir))
    violations_table.replace(contracts_df.withColumn("fault", violation))
    return violations_table.read().select(
        "product", "contract_id", "fault", "customer_id"
    )


def customer_validation(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Count the customer records that cause sections III and IV to double-count or omit amounts."""
    tables = open_tables(spark, data_dir)
    customer_id = col("customer_id")
    customer_class = struct("customer_kind", "type_code")
    # A group has multiple distinct values if and only if its min and max differ, which avoids a
    # distinct count. Only the groups that fail a check are joined back.
    duplicate_ids_df = (
        tables.customers.groupBy(customer_id)
        .agg(
            count("*").alias("records"),
            (F.min(customer_class) != F.max(customer_class)).alias("conflicts"),
        )
        .where(col("records") > 1)
    )
    shared_accounts_df = (
        tables.customers.groupBy("account_id")
        .agg((F.min(customer_id) != F.max(customer_id)).alias("is_shared"))
        .where("is_shared")
    )
    customers_df = with_type_count(tables.customers, tables.types)
    customers_df = skew_safe_join(
        skew_safe_join(customers_df, duplicate_ids_df, ["customer_id"]),
        shared_accounts_df,
        ["account_id"],
    )

    has_known_type = col("type_count") > 0
    checks = {
        "repeated_id": col("records") > 1,
        "conflicting_class": col("conflicts"),
        "shared_account": col("is_shared"),
        "unknown_type": col("type_code").isNotNull() & ~has_known_type,
        "both_sections": has_known_type & is_individual(),
        "no_section": ~has_known_type & ~is_individual(),
    }
    checks = {
        name: customer_id.isNotNull() & is_violated
        for name, is_violated in checks.items()
    }
    return (
        customers_df.withColumn(
            "fault", _explode_violations({"no_id": customer_id.isNull(), **checks})
        )
        .groupBy(customer_id, "fault")
        .agg(count("*").alias("row_count"))
    )


def _explode_violations(checks: Mapping[str, Column]) -> Column:
    """Return a generator column that emits the name of each check that the row violates."""
    violations = array(
        *(when(is_violated, name) for name, is_violated in checks.items())
    )
    return explode(array_compact(violations))
