"""Export a masked deposit book for test environments, with IDs tokenized and names redacted."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, count, lit, sha2

from depositlens.defaults import CLOSING_DATE, OPENING_DATE
from depositlens.functions.dates import DateLike
from depositlens.functions.money import sum_money, wide
from depositlens.operators.differences import diff_row_counts
from depositlens.operators.rows import append
from depositlens.plans.report.jobs import build_report
from depositlens.plans.storage.loading import SOURCE_TABLES, write_tables
from depositlens.sources.schemas import TABLE_SCHEMAS
from depositlens.sources.store import FULL_COMMIT, CommitFolders, resolve_store_dir
from depositlens.sources.tables import BankTables, Source, open_tables

# This secret is public, so anyone can re-identify its tokens. Use it only for synthetic data.
PUBLIC_SECRET = "test-book"

_ID_COLUMNS = ("customer_id", "account_id")
_AMOUNT_COLUMN_BY_TABLE = {
    "demand_ledger": "balance",
    "savings_deposits": "amount",
    "term_deposits": "amount",
}


class MaskingError(RuntimeError):
    """Raised when the masked tables produce a different report from the source tables."""


def token(column: str, secret: str) -> Column:
    """Return the hex SHA-256 digest of the secret, column name and value. Null IDs stay null."""
    return sha2(concat(lit(f"{secret}:{column}:"), column), 256)


def mask_tables(tables: BankTables, secret: str) -> BankTables:
    """Return the tables with IDs tokenized and customer names set to null."""
    if not secret:
        raise ValueError("the secret cannot be empty")
    mask_exprs = {column: token(column, secret) for column in _ID_COLUMNS}
    mask_exprs["customer_name"] = lit(None).cast("string")

    def mask_table(name: str) -> DataFrame:
        columns = (
            mask_exprs.get(column, col(column)).alias(column)
            for column in TABLE_SCHEMAS[name]
        )
        return tables.table(name).select(*columns)

    return BankTables(tables.spark, mask_table)


def _open_export_commits(spark: SparkSession, store_dir: str) -> CommitFolders:
    return CommitFolders(spark, f"{store_dir}/masked_book")


def get_masked_data_dir(spark: SparkSession, store_dir: str) -> str:
    """Return the latest committed export's directory, a `data_dir` for any job on its five tables."""
    last_commit = _open_export_commits(spark, store_dir).last_commit()
    if last_commit is None:
        raise LookupError(f"no masked book has been exported to {store_dir}")
    return last_commit.folder


def masked_book_export(
    spark: SparkSession,
    data_dir: Source,
    store_dir: str | None = None,
    secret: str = PUBLIC_SECRET,
    opening: DateLike = OPENING_DATE,
    closing: DateLike = CLOSING_DATE,
) -> DataFrame:
    """Export the five tables with IDs tokenized and names redacted, and return totals per token.

    Tokens are deterministic across tables and runs for a given `secret`. The default secret is
    public, so provide your own for real data. The job does not persist it, but it appears as a
    literal in query plans: keep the Spark event log private, or redact the secret with
    `spark.sql.redaction.string.regex`.

    The masked tables replace the previous export atomically, and only if they produce the same
    deposit report as the source. Otherwise the job raises a `MaskingError`.
    """
    source_tables = open_tables(spark, data_dir)
    with _open_export_commits(spark, resolve_store_dir(spark, store_dir)).committing(
        FULL_COMMIT
    ) as commit_dir:
        write_tables(mask_tables(source_tables, secret), commit_dir)
        masked_tables = open_tables(spark, commit_dir)
        report_dfs = (
            build_report(tables, opening, closing)
            for tables in (source_tables, masked_tables)
        )
        if mismatch := diff_row_counts(*report_dfs).first():
            raise MaskingError(
                f"the masked book changes line {mismatch.line_no} of the report"
            )
    return append(
        *(
            _compute_token_totals(masked_tables, name, column)
            for name in SOURCE_TABLES
            for column in _ID_COLUMNS
            if column in TABLE_SCHEMAS[name]
        )
    )


def _compute_token_totals(tables: BankTables, name: str, column: str) -> DataFrame:
    amount_sum = (
        sum_money(_AMOUNT_COLUMN_BY_TABLE[name])
        if name in _AMOUNT_COLUMN_BY_TABLE
        else wide(lit(None))
    )
    keys = lit(name).alias("table_name"), lit(column).alias("column_name")
    grouped_by_token = tables.table(name).groupBy(*keys, col(column).alias("token"))
    return grouped_by_token.agg(
        count("*").alias("row_count"), amount_sum.alias("amount_sum")
    )
