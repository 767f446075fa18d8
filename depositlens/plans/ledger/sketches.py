"""Approximate ledger activity metrics, using fixed-size sketches to avoid shuffling account IDs."""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    xxhash64,
)

from depositlens.functions.dates import month_start
from depositlens.sources.tables import Source, open_tables

GRAINS = ["month", "quarter", "year"]

# 2^14 buckets give a standard error of 0.8%.
_HLL_LOG_BUCKETS = 14

# A frequent-items sketch tracking k items has a count error below 3.5 / k of the total row count.
_FREQUENT_ITEMS_ERROR = 3.5


def _read_account_months(spark: SparkSession, data_dir: Source) -> DataFrame:
    ledger = open_tables(spark, data_dir).ledger
    valid_rows = ledger.where(col("account_id").isNotNull() & col("txn_ts").isNotNull())
    return valid_rows.select("account_id", month_start("txn_ts").alias("month_start"))


def approx_active_accounts(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Estimate the number of distinct active accounts per month, quarter and year.

    Monthly HyperLogLog sketches are built in one pass and merged for the coarser grains.
    """
    # Hash the IDs first because the sketch ignores empty strings.
    sketch = hll_sketch_agg(xxhash64("account_id"), _HLL_LOG_BUCKETS)
    period_start = call_function("trunc", col("month_start"), col("grain"))
    return (
        _read_account_months(spark, data_dir)
        .groupBy("month_start")
        .agg(sketch.alias("sketch"))
        .withColumn("grain", explode(lit(GRAINS)))
        .groupBy("grain", period_start.alias("period_start"))
        .agg(hll_sketch_estimate(hll_union_agg("sketch")).alias("account_estimate"))
    )


def approx_busiest_accounts(
    spark: SparkSession, data_dir: Source, min_share: float = 0.002
) -> DataFrame:
    """Find the heavy-hitter accounts that produce a large share of each month's ledger rows.

    The result includes every account with at least `min_share` of a month's rows, and none with
    less than half of that. The count error is below `min_share` / 4 of the month's rows.
    """
    tolerance = min_share / 4
    top_items = call_function(
        "approx_top_k",
        col("account_id"),
        lit(ceil(2 / min_share)),
        lit(ceil(_FREQUENT_ITEMS_ERROR / tolerance)),
    )
    return (
        _read_account_months(spark, data_dir)
        .groupBy("month_start")
        .agg(top_items.alias("top"), count("*").alias("month_rows"))
        .select(
            "month_start",
            inline("top").alias("account_id", "row_estimate"),
            "month_rows",
        )
        .where(col("row_estimate") >= col("month_rows") * (min_share - tolerance))
    )
