"""Depositor churn between month ends, estimated with set operations on stored theta sketches.

A theta sketch retains a bounded number of a set's smallest hashes. Unlike counts, sketches support
intersection and difference, so one sketch per month end is enough to compare any pair of months.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    sequence,
    spark_partition_id,
    theta_difference,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    xxhash64,
)

from depositlens.defaults import HISTORY_END, HISTORY_START
from depositlens.functions.calendars import CustomCalendar, MonthEndCalendar
from depositlens.functions.dates import DateLike, is_ever_active
from depositlens.operators.rows import append
from depositlens.plans.book import contracts
from depositlens.sources.store import DatePartitionedTable, resolve_store_dir
from depositlens.sources.tables import BankTables, Source, open_tables

# 2^16 hashes take 512 kB. Any estimate then has a standard error of at most 0.4% of the depositors
# at either date, and is exact while the depositor count is below the sketch size.
LOG_SKETCH_SIZE = 16

# Merge the scan tasks' partial sketches by salt bucket first, so that no task reads them all.
_MERGE_SALT_BUCKETS = 256


def depositor_sketches(spark: SparkSession, store_dir: str) -> DatePartitionedTable:
    """Return the table that stores one depositor `sketch` per `month_end` partition."""
    schema = {"month_end": "date", "sketch": "binary"}
    return DatePartitionedTable(
        spark, f"{store_dir}/depositor_sketches", schema, "month_end"
    )


def build_depositor_sketches(
    tables: BankTables,
    calendar: MonthEndCalendar,
    log_sketch_size: int = LOG_SKETCH_SIZE,
) -> DataFrame:
    """Build a `sketch` of active contract owners per `month_end`, without shuffling their IDs."""
    start_slot = calendar.slot_of("start_date")
    maturity_slot = calendar.slot_of("maturity_date")
    contracts_df = contracts(tables).where(
        col("customer_id").isNotNull() & is_ever_active()
    )
    # Hash the IDs first, because theta sketches ignore empty strings.
    active_df = contracts_df.where(start_slot < maturity_slot).select(
        explode(sequence(start_slot, maturity_slot - 1)).alias("slot"),
        xxhash64("customer_id").alias("depositor"),
        (spark_partition_id() % _MERGE_SALT_BUCKETS).alias("lane"),
    )
    month_spine_df = tables.spark.range(1).select(
        explode(calendar.slots()).alias("slot")
    )
    return (
        append(active_df, month_spine_df)
        .groupBy("slot", "lane")
        .agg(theta_sketch_agg("depositor", log_sketch_size).alias("sketch"))
        .groupBy(calendar.date_of().alias("month_end"))
        .agg(theta_union_agg("sketch", log_sketch_size).alias("sketch"))
    )


def compute_churn(
    sketch_table: DatePartitionedTable, month_ends: Iterable[DateLike]
) -> DataFrame:
    """Estimate retained, acquired and churned depositors for each pair of stored `month_ends`."""
    calendar = CustomCalendar(month_ends)
    sketches_df = sketch_table.read(calendar.dates)
    later_slots = F.filter(
        calendar.slots(), lambda slot: slot > calendar.slot_of("opening_date")
    )
    pairs_df = (
        sketches_df.toDF("opening_date", "opening")
        .withColumn("slot", explode(later_slots))
        .withColumn("closing_date", calendar.date_of())
        .join(sketches_df.toDF("closing_date", "closing"), "closing_date")
    )
    churn_sketches = {
        "kept": theta_intersection("opening", "closing"),
        "won": theta_difference("closing", "opening"),
        "lost": theta_difference("opening", "closing"),
    }
    estimates = (
        theta_sketch_estimate(sketch).alias(f"{name}_estimate")
        for name, sketch in churn_sketches.items()
    )
    return pairs_df.select("opening_date", "closing_date", *estimates)


def approx_depositor_churn(
    spark: SparkSession,
    data_dir: Source,
    store_dir: str | None = None,
    first: DateLike = HISTORY_START,
    last: DateLike = HISTORY_END,
) -> DataFrame:
    """Estimate retained, acquired and churned depositors between any two month ends.

    A depositor is the owner of an active savings or term contract of any amount. The job stores one
    bounded-size sketch per month end from `first` to `last`, then queries only those sketches.
    Estimates are within 2% of the depositors at either date, which is five standard errors.
    """
    calendar = MonthEndCalendar(first, last)
    sketch_table = depositor_sketches(spark, resolve_store_dir(spark, store_dir))
    sketch_table.replace(
        build_depositor_sketches(open_tables(spark, data_dir), calendar), calendar.dates
    )
    return compute_churn(sketch_table, calendar.dates)
