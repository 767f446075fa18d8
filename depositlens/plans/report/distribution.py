"""Size distribution of the balances and contracts underlying the report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    get,
    lit,
    percentile_approx,
    posexplode,
)

from depositlens.defaults import CLOSING_DATE
from depositlens.functions.dates import DateLike
from depositlens.functions.money import REPORT_RATES, Rates, wide
from depositlens.plans.book import holdings
from depositlens.sources.tables import Source, open_tables

PERCENTILES = [10, 25, 50, 75, 90, 99]

# The relative rank error is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 2000


def approx_balance_quantiles(
    spark: SparkSession,
    data_dir: Source,
    as_of: DateLike = CLOSING_DATE,
    rates: Rates = REPORT_RATES,
) -> DataFrame:
    """Estimate the percentiles of each product's balances or contract amounts, in VND."""
    values = (
        holdings(open_tables(spark, data_dir), {"amount": as_of})
        .where(col("amount").isNotNull())
        .select("product", wide(rates.to_vnd("amount")).alias("value_vnd"))
        .withColumn("size", col("value_vnd").cast("double"))
    )
    quantiles = percentile_approx(
        "size", [p / 100 for p in PERCENTILES], _PERCENTILE_ACCURACY
    )
    estimates = (
        values.groupBy("product")
        .agg(count("*").alias("value_count"), quantiles.alias("sizes"))
        .select("product", "value_count", posexplode("sizes").alias("position", "size"))
        .withColumn("percentile_no", get(lit(PERCENTILES), col("position")))
    )
    # The sketch stores doubles, which lose precision on large amounts. Join the estimates (one row
    # per product and percentile) back to the data to recover an exact amount.
    return (
        values.join(broadcast(estimates), ["product", "size"])
        .groupBy("product", "percentile_no", "value_count")
        .agg(F.max("value_vnd").alias("value_vnd"))
    )
