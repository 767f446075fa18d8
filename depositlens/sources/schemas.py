"""Schemas of the input tables.

The source systems enforce no key constraints. Only `txn_id`, `loaded_ts` and the row IDs
(`contract_id`, `quote_id`, `request_id`) are guaranteed non-null, and only the row IDs are unique.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from depositlens.functions.money import AMOUNT_TYPE

# Maps column names to Spark SQL types, in column order.
Schema = Mapping[str, str]

LEDGER_SCHEMA: Schema = {
    "txn_id": "bigint",
    "account_id": "string",
    "currency": "string",
    "txn_ts": "timestamp_ntz",
    "balance": AMOUNT_TYPE,
    "loaded_ts": "timestamp_ntz",
}

# Partition column for stored copies of the ledger: the first day of the month of `txn_ts`.
LEDGER_MONTH = "txn_month"

CONTRACTS: Schema = {
    "contract_id": "bigint",
    "customer_id": "string",
    "currency": "string",
    "amount": AMOUNT_TYPE,
    "start_date": "date",
    "maturity_date": "date",
}

TABLE_SCHEMAS: Mapping[str, Schema] = {
    "demand_ledger": LEDGER_SCHEMA,
    "savings_deposits": CONTRACTS,
    "term_deposits": CONTRACTS,
    "customers": {
        "customer_id": "string",
        "account_id": "string",
        "customer_kind": "string",
        "type_code": "string",
        "customer_name": "string",
    },
    "enterprise_types": {
        "type_id": "bigint",
        "type_code": "string",
        "type_name": "string",
    },
    "fx_rates": {
        "quote_id": "bigint",
        "currency": "string",
        "rate_date": "date",
        "vnd_rate": AMOUNT_TYPE,
    },
    "report_requests": {
        "request_id": "bigint",
        "opening_date": "string",
        "closing_date": "string",
    },
}


class SchemaError(ValueError):
    """Raised when a table is missing, or a required column is missing or has the wrong type."""


def to_ddl(schema: Schema) -> str:
    """Format the schema as a DDL string for Spark's readers."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in schema.items())


def conform_to_schema(df: DataFrame, schema: Schema) -> DataFrame:
    """Select only the schema's columns, in order, and cast them to their declared types."""
    return df.select(*(col(name).cast(data_type) for name, data_type in schema.items()))


def create_empty_df(spark: SparkSession, schema: Schema) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from joins and unions."""
    null_columns = (
        lit(None).cast(data_type).alias(name) for name, data_type in schema.items()
    )
    return spark.range(0).select(*null_columns).where(lit(False))


def validate_columns(table_name: str, actual_schema: Schema) -> None:
    """Raise a `SchemaError` listing each required column that is missing or has the wrong type."""
    mismatches = [
        f"{name} is {actual_schema.get(name, 'missing')}, expected {expected_type}"
        for name, expected_type in TABLE_SCHEMAS[table_name].items()
        if actual_schema.get(name) != expected_type
    ]
    if mismatches:
        raise SchemaError(f"{table_name}: {'; '.join(mismatches)}")
