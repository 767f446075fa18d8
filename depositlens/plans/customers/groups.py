"""Customers linked through shared payment accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count

from depositlens.defaults import CLOSING_DATE
from depositlens.functions.dates import DateLike
from depositlens.functions.money import REPORT_RATES, Rates, sum_money
from depositlens.operators.graphs import connected_components
from depositlens.operators.joins import skew_safe_join
from depositlens.operators.rows import append
from depositlens.plans.book import compute_account_values
from depositlens.sources.tables import Source, open_tables


def linked_depositor_groups(
    spark: SparkSession,
    data_dir: Source,
    as_of: DateLike = CLOSING_DATE,
    rates: Rates = REPORT_RATES,
) -> DataFrame:
    """Group customers into connected components by shared account, counting each balance once.

    The group ID is its smallest customer ID. A customer with no shared account is its own group.
    """
    tables = open_tables(spark, data_dir)
    customers_df = tables.customers.where(col("customer_id").isNotNull())
    holders_df = customers_df.where(col("account_id").isNotNull())

    # Linking each holder to the account's first holder connects them all without pairwise edges.
    first_holders_df = holders_df.groupBy("account_id").agg(
        F.min("customer_id").alias("first_holder")
    )
    edges_df = skew_safe_join(holders_df, first_holders_df, ["account_id"]).select(
        "customer_id", "first_holder"
    )
    components_df = connected_components(edges_df).toDF("customer_id", "group_id")

    # Attribute each account only to its first holder, so its group counts it exactly once.
    accounts_df = first_holders_df.join(
        compute_account_values(tables, as_of, rates), "account_id", "left"
    )
    attributed_df = accounts_df.withColumnRenamed("first_holder", "customer_id")
    customer_totals_df = (
        append(customers_df.select("customer_id"), attributed_df)
        .groupBy("customer_id")
        .agg(
            count("account_id").alias("accounts"),
            F.sum("demand_vnd").alias("demand_vnd"),
        )
    )

    def with_group_id(df: DataFrame) -> DataFrame:
        joined_df = df.join(components_df, "customer_id", "left")
        return joined_df.withColumn("group_id", coalesce("group_id", "customer_id"))

    group_totals_df = (
        with_group_id(customer_totals_df)
        .groupBy("group_id")
        .agg(
            count("*").alias("group_size"),
            F.sum("accounts").alias("account_count"),
            sum_money("demand_vnd").alias("group_demand_vnd"),
        )
    )
    return skew_safe_join(
        with_group_id(customers_df.select("customer_id").distinct()),
        group_totals_df,
        ["group_id"],
    )
