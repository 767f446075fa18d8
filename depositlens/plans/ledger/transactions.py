"""Jobs that process each account's transactions in time order.

A single collection account can make up much of the ledger, so `SlicedWindow` is used to handle skew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, max_by, struct

from depositlens.defaults import CLOSING_DATE, OPENING_DATE
from depositlens.functions.dates import (
    Cutoff,
    DateLike,
    date_literal,
    month_start,
    period,
)
from depositlens.functions.money import (
    AMOUNT_TYPE,
    REPORT_RATES,
    Rates,
    or_zero,
    sum_money,
    wide,
)
from depositlens.operators.snapshots import (
    RECENCY_ORDER,
    filter_after,
    postings,
    filter_as_of,
)
from depositlens.operators.windows import SlicedWindow
from depositlens.plans.book import BALANCE_KEY
from depositlens.sources.schemas import LEDGER_SCHEMA
from depositlens.sources.store import StoredTable, resolve_store_dir
from depositlens.sources.scratch import materialize
from depositlens.sources.tables import Source, is_file_backed, open_tables


def ledger_up_to(
    spark: SparkSession,
    data_dir: Source,
    as_of: DateLike = CLOSING_DATE,
    cutoff: Cutoff = Cutoff.END_OF_DAY,
) -> DataFrame:
    """Return the ledger rows up to the cutoff on `as_of`."""
    return filter_as_of(open_tables(spark, data_dir).ledger, as_of, cutoff).select(
        *LEDGER_SCHEMA
    )


def ledger_in_vnd(
    spark: SparkSession, data_dir: Source, rates: Rates = REPORT_RATES
) -> DataFrame:
    """Convert each ledger balance to VND and flag rows that use the fallback rate."""
    return open_tables(spark, data_dir).ledger.select(
        "txn_id",
        *BALANCE_KEY,
        "balance",
        wide(rates.to_vnd("balance")).alias("balance_vnd"),
        (~rates.lists()).alias("at_fallback_rate"),
    )


def period_activity(
    spark: SparkSession,
    data_dir: Source,
    opening: DateLike = OPENING_DATE,
    closing: DateLike = CLOSING_DATE,
) -> DataFrame:
    """Summarise each account's ledger rows after the earlier report date and through the later one."""
    start_date, end_date = sorted(period(opening, closing).values())
    return (
        filter_as_of(
            filter_after(open_tables(spark, data_dir).ledger, start_date), end_date
        )
        .groupBy("account_id")
        .agg(
            count("*").alias("row_count"),
            F.min("txn_ts").alias("first_txn_ts"),
            F.max("txn_ts").alias("last_txn_ts"),
        )
        .withColumns(
            {
                "after_date": date_literal(start_date),
                "through_date": date_literal(end_date),
            }
        )
    )


def transactions_by_recency(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Number each account's transactions from newest to oldest, across all currencies."""
    ledger = open_tables(spark, data_dir).ledger
    columns = ("txn_id", "currency", "txn_ts", "balance")
    # Use the file row index as a tiebreaker so that even large runs of exact duplicates can be sliced.
    if not is_file_backed(ledger):
        ledger = materialize(ledger.select("account_id", *columns), "ledger")
    ledger = ledger.select("account_id", *columns, "_metadata.row_index")
    window = SlicedWindow(
        ledger, ["account_id"], [*RECENCY_ORDER, "currency", "txn_id", "row_index"]
    )
    ranked = window.row_number(ledger, "recency", descending=True)
    return ranked.select("account_id", "recency", *columns)


def account_turnover(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Compute monthly inflows and outflows from the changes between consecutive balances.

    Null balances and the balance before an account's first transaction are treated as 0.
    """
    ledger = open_tables(spark, data_dir).ledger
    balances = postings(ledger, BALANCE_KEY).withColumn("balance", or_zero("balance"))
    balances = SlicedWindow(ledger, BALANCE_KEY, ["txn_ts"]).lag(
        balances, "balance", "previous"
    )
    delta = col("balance") - or_zero("previous")
    return balances.groupBy(
        *BALANCE_KEY, month_start("txn_ts").alias("month_start")
    ).agg(
        count("*").alias("posting_count"),
        sum_money(delta, delta > 0).alias("inflow"),
        sum_money(-delta, delta < 0).alias("outflow"),
        max_by("balance", "txn_ts").alias("closing_balance"),
    )


def balance_history(spark: SparkSession, store_dir: str) -> StoredTable:
    """Return the table that stores balance validity intervals."""
    schema = {
        "account_id": "string",
        "currency": "string",
        "valid_from": "timestamp_ntz",
        "valid_to": "timestamp_ntz",
        "balance": AMOUNT_TYPE,
    }
    return StoredTable(spark, f"{store_dir}/balance_history", schema)


def balance_validity_intervals(
    spark: SparkSession, data_dir: Source, store_dir: str | None = None
) -> DataFrame:
    """Store balances as SCD Type 2 intervals, so a point-in-time query is a single range lookup.

    `valid_to` is exclusive, and null for the current balance.
    """
    ledger = open_tables(spark, data_dir).ledger
    window = SlicedWindow(ledger, BALANCE_KEY, ["txn_ts"])
    # Wrap in a struct to distinguish a null balance from the null lag of an account's first posting.
    balance_struct = struct("balance")
    changes = (
        window.lag(
            window.sliced(postings(ledger, BALANCE_KEY)), balance_struct, "previous"
        )
        .where(~balance_struct.eqNullSafe(col("previous")))
        .drop("previous")
    )
    intervals = window.lead(changes, "txn_ts", "valid_to")

    history = balance_history(spark, resolve_store_dir(spark, store_dir))
    history.replace(intervals.withColumnRenamed("txn_ts", "valid_from"))
    return history.read()
