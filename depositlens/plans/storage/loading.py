"""Load the source tables into the reporting store."""

from __future__ import annotations

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, least, lit, when

from depositlens.functions.dates import month_start
from depositlens.functions.money import sum_money, wide
from depositlens.operators.joins import join_aggregates_or_zero
from depositlens.operators.rows import append, create_literal_df
from depositlens.sources.folders import create_file
from depositlens.sources.schemas import LEDGER_MONTH, TABLE_SCHEMAS
from depositlens.sources.store import FULL_COMMIT, CommitFolders, resolve_store_dir
from depositlens.sources.tables import (
    BY_MONTH_MARKER,
    BankTables,
    Source,
    open_tables,
    table_path,
    validate_table_schema,
)

SOURCE_TABLES = (
    "demand_ledger",
    "savings_deposits",
    "term_deposits",
    "customers",
    "enterprise_types",
)
_MONEY_COLUMNS = ("balance", "amount")


def _open_load_commits(spark: SparkSession, store_dir: str) -> CommitFolders:
    return CommitFolders(spark, f"{store_dir}/bank_tables")


def get_loaded_data_dir(spark: SparkSession, store_dir: str) -> str:
    """Return the latest committed load's directory, a `data_dir` for any job on its five tables."""
    last_commit = _open_load_commits(spark, store_dir).last_commit()
    if last_commit is None:
        raise LookupError(f"no tables have been loaded into {store_dir}")
    return last_commit.folder


def load_bank_tables(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Copy the five source tables unchanged into the store, and return the copy's control totals.

    All schemas are validated before anything is written, and the five tables replace the previous
    load atomically. The ledger is partitioned by month, so jobs that filter by date benefit from
    partition pruning.
    """
    for table_name in SOURCE_TABLES:
        validate_table_schema(spark, data_dir, table_name)
    with _open_load_commits(spark, resolve_store_dir(spark, store_dir)).committing(
        FULL_COMMIT
    ) as commit_dir:
        write_tables(open_tables(spark, data_dir), commit_dir)
    return compute_control_totals(open_tables(spark, commit_dir))


def write_tables(tables: BankTables, output_dir: str) -> None:
    """Write the five source tables to a new data directory, partitioning the ledger by month."""
    for table_name in SOURCE_TABLES:
        _create_writer(tables, table_name).parquet(table_path(output_dir, table_name))
    create_file(
        tables.spark, f"{table_path(output_dir, 'demand_ledger')}/{BY_MONTH_MARKER}"
    )


def _create_writer(tables: BankTables, table_name: str) -> DataFrameWriter:
    if table_name != "demand_ledger":
        return tables.table(table_name).write
    ledger_df = tables.ledger.withColumn(LEDGER_MONTH, month_start("txn_ts"))
    return ledger_df.hint("rebalance", LEDGER_MONTH).write.partitionBy(LEDGER_MONTH)


def compute_control_totals(tables: BankTables) -> DataFrame:
    """Return exact row, null and distinct counts per column, plus the sum of each money column."""
    keys = ["table_name", "column_name"]
    table_columns = [
        (table_name, column)
        for table_name in SOURCE_TABLES
        for column in TABLE_SCHEMAS[table_name]
    ]
    totals_df = join_aggregates_or_zero(
        create_literal_df(tables.spark, keys, table_columns),
        append(
            *(_value_counts(tables, *table_column) for table_column in table_columns)
        ),
        keys,
        {
            "row_count": F.sum("count"),
            "null_count": F.sum(when(col("is_null"), col("count"))),
            "distinct_count": count_if(~col("is_null")),
            "amount_sum": sum_money("amount"),
        },
    )
    is_money = col("column_name").isin(*_MONEY_COLUMNS)
    return totals_df.withColumn("amount_sum", when(is_money, col("amount_sum")))


def _value_counts(tables: BankTables, table_name: str, column: str) -> DataFrame:
    """Return one row per distinct value of a column, with its count.

    Parquet column pruning means separate scans cost nothing extra. Grouping each column separately
    is about twice as fast as several distinct counts in one aggregation, which expands every row
    once per column.
    """
    amount = col(column) * col("count") if column in _MONEY_COLUMNS else lit(None)
    counts_df = tables.table(table_name).groupBy(column).count()
    return counts_df.select(
        lit(table_name).alias("table_name"),
        lit(column).alias("column_name"),
        "count",
        isnull(column).alias("is_null"),
        wide(amount).alias("amount"),
    )


def table_completeness(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Scan each source table in full, and count its total rows and its rows with no nulls."""
    tables = open_tables(spark, data_dir)
    count_dfs = []
    for table_name in SOURCE_TABLES:
        is_complete = least(
            *(col(column).isNotNull() for column in TABLE_SCHEMAS[table_name])
        )
        count_dfs.append(
            tables.table(table_name).select(
                lit(table_name).alias("table_name"),
                count("*").alias("row_count"),
                count_if(is_complete).alias("complete_count"),
            )
        )
    return append(*count_dfs)
