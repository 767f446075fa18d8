"""Customer segmentation by deposit size and product mix."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, get, greatest, lit, log1p

from depositlens.defaults import CLOSING_DATE
from depositlens.functions.dates import DateLike
from depositlens.functions.money import REPORT_RATES, Rates
from depositlens.plans.book import PRODUCTS, positions
from depositlens.sources.scratch import materialize
from depositlens.sources.tables import Source, open_tables


def depositor_clusters(
    spark: SparkSession,
    data_dir: Source,
    as_of: DateLike = CLOSING_DATE,
    count: int = 5,
    rates: Rates = REPORT_RATES,
) -> DataFrame:
    """Segment customers by k-means on their log-transformed demand, savings and term balances.

    Clusters are numbered from 0 in ascending order of the sum of their centroid coordinates.
    """
    amount_cols = [f"{product}_vnd" for product in PRODUCTS]
    positions_df = positions(open_tables(spark, data_dir), {"vnd": as_of}, rates)
    customers = materialize(
        positions_df.select("customer_id", *amount_cols), "positions"
    )
    if customers.isEmpty():
        return customers.withColumn("cluster_no", lit(0))

    log_amounts = array(*(log1p(greatest(name, lit(0))) for name in amount_cols))
    features_df = customers.withColumn("features", array_to_vector(log_amounts))
    model = KMeans(k=count, seed=0, maxIter=100, tol=0.01).fit(features_df)

    sort_keys = [
        (sum(centroid), index) for index, centroid in enumerate(model.clusterCenters())
    ]
    cluster_ranks = lit([sorted(sort_keys).index(key) for key in sort_keys])
    cluster_no = get(cluster_ranks, col("prediction")).alias("cluster_no")
    return model.transform(features_df).select(*customers.columns, cluster_no)
