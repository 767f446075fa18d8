"""Persistent ledger and customer tables, bucketed by account."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    size,
    to_date,
    when,
)

from depositlens.functions.dates import DateLike, date_literal, epoch_micros
from depositlens.operators.rows import append
from depositlens.plans.book import get_account_holders
from depositlens.sources.bucketed import MIN_HOT_KEY_ROWS, BucketedTable
from depositlens.sources.catalog_tables import get_or_create_store_database
from depositlens.sources.schemas import TABLE_SCHEMAS
from depositlens.sources.store import resolve_store_dir
from depositlens.sources.tables import Source, open_tables

SECOND_LOAD_DATE = date(2024, 7, 1)

_MIN_WATERMARK = -(1 << 63)


class AccountStore:
    """Manages the `ledger_by_account` and `customers_by_account` catalog tables in a database."""

    def __init__(
        self,
        spark: SparkSession,
        store_dir: str,
        buckets: int,
        database: str | None = None,
        min_busy_rows: int = MIN_HOT_KEY_ROWS,
    ):
        database = get_or_create_store_database(spark, store_dir, database)

        def open_bucketed_table(
            name: str, source_table: str, secondary_sort_col: str
        ) -> BucketedTable:
            path = f"{store_dir}/{name}"
            sort_cols = ["account_id", secondary_sort_col]
            schema = TABLE_SCHEMAS[source_table]
            name = f"{database}.{name}"
            return BucketedTable(
                spark, path, name, schema, sort_cols, buckets, min_busy_rows
            )

        self.ledger = open_bucketed_table(
            "ledger_by_account", "demand_ledger", "txn_ts"
        )
        self.customers = open_bucketed_table(
            "customers_by_account", "customers", "customer_id"
        )

    def load_ledger(self, ledger_df: DataFrame, before: DateLike | None = None) -> None:
        """Append rows loaded after the stored watermark and, if given, before 00:00 on `before`.

        Each batch is labelled with its latest load timestamp, so reruns are idempotent. Raises
        `ValueError` if the source has gained rows at or below the watermark, since no incremental
        load would pick them up.
        """
        watermark = max(map(int, self.ledger.labels()), default=_MIN_WATERMARK)
        loaded_micros = epoch_micros("loaded_ts")
        is_pending = loaded_micros > watermark
        if before is not None:
            is_pending &= col("loaded_ts") < date_literal(before).cast("timestamp_ntz")
        agg_exprs = count_if(loaded_micros <= watermark), F.max(
            when(is_pending, loaded_micros)
        )
        old_row_count, new_watermark = ledger_df.agg(*agg_exprs).first()
        if old_row_count and old_row_count > self.ledger.read().count():
            raise ValueError(
                f"the ledger has gained rows older than those in {self.ledger.name}"
            )
        if new_watermark is not None:
            self.ledger.add(
                ledger_df.where(is_pending & (loaded_micros <= new_watermark)),
                str(new_watermark),
            )

    def holder_activity(self) -> DataFrame:
        """Return each holder's account activity. Only rows with hot keys are shuffled."""
        hot_keys = self.ledger.busy_keys() | self.customers.busy_keys()
        splits = zip(
            self.customers.split(hot_keys), self.ledger.split(hot_keys), strict=True
        )
        return append(
            *(
                summarize_holder_activity(customers_df, ledger_df)
                for customers_df, ledger_df in splits
            )
        )


def summarize_holder_activity(
    customers_df: DataFrame, ledger_df: DataFrame
) -> DataFrame:
    """Return activity counts and first/last timestamps per known (customer, account) pair."""
    # A second count_distinct would force a shuffle. collect_set is safe as dates have low cardinality.
    active_days = size(collect_set(to_date("txn_ts"))).cast("bigint")
    activity_df = ledger_df.groupBy("account_id").agg(
        count("*").alias("row_count"),
        count_distinct("txn_id").alias("txn_count"),
        active_days.alias("active_days"),
        F.min("txn_ts").alias("first_txn_ts"),
        F.max("txn_ts").alias("last_txn_ts"),
    )
    joined_df = get_account_holders(customers_df).join(
        activity_df.hint("merge"), "account_id", "left"
    )
    return joined_df.select("customer_id", *activity_df.columns).fillna(0)


def account_activity_store(
    spark: SparkSession,
    data_dir: Source,
    store_dir: str | None = None,
    database: str | None = None,
    second_load: DateLike = SECOND_LOAD_DATE,
    buckets: int = 0,
) -> DataFrame:
    """Store the ledger and customers bucketed by account, and return each holder's activity.

    Ledger rows loaded before `second_load` form the first batch and the rest form the second. Later
    runs append newly loaded rows and overwrite the customers. A shared account is reported in full
    for each holder. `txn_count` counts distinct transaction IDs and `active_days` distinct dates.

    `buckets` must not change once the store is created. The default, 0, uses the session's number
    of shuffle partitions.
    """
    tables = open_tables(spark, data_dir)
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    store = AccountStore(spark, resolve_store_dir(spark, store_dir), buckets, database)
    store.customers.replace(tables.customers)
    store.load_ledger(tables.ledger, second_load)
    store.load_ledger(tables.ledger)
    return store.holder_activity()
