"""Contract renewal chains. No column links a renewal to its predecessor, so links are inferred."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct, when

from depositlens.functions.dates import is_ever_active
from depositlens.operators.graphs import find_chain_roots
from depositlens.operators.rows import explode_variants
from depositlens.operators.windows import SlicedWindow
from depositlens.plans.book import contracts
from depositlens.sources.tables import Source, open_tables


def filter_renewable(contracts_df: DataFrame) -> DataFrame:
    """Keep contracts that can renew or be renewed: those with an owner, currency and valid term."""
    has_owner_and_currency = (
        col("customer_id").isNotNull() & col("currency").isNotNull()
    )
    return contracts_df.where(has_owner_and_currency & is_ever_active())


def explode_contract_events(contracts_df: DataFrame) -> DataFrame:
    """Explode each contract into a start and a maturity event, adding `day` and a `starts` flag."""
    events = explode_variants(
        {"day": col("start_date"), "starts": lit(True)},
        {"day": col("maturity_date"), "starts": lit(False)},
    )
    return contracts_df.select("*", events)


def renewal_chains(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Trace each contract to the root of its renewal chain, to show effective deposit tenure.

    Within a product, customer and currency, contracts that mature on a given day are paired in
    contract ID order with those that start on that day.
    """
    contracts_df = contracts(open_tables(spark, data_dir))
    with_roots_df = contracts_df.withColumn(
        "node", struct("product", "contract_id")
    ).join(find_chain_roots(_build_renewal_links(contracts_df)), "node", "left")
    # Start dates strictly increase along a chain, so a partition has at most one contract per day.
    chain_window = Window.partitionBy("product", "first_contract_id")
    return with_roots_df.withColumn(
        "first_contract_id", coalesce("root.contract_id", "contract_id")
    ).select(
        "product",
        "contract_id",
        "first_contract_id",
        coalesce("depth", lit(0)).alias("renewal_no"),
        count("*").over(chain_window).cast("int").alias("chain_length"),
        F.min("start_date").over(chain_window).alias("chain_start"),
    )


def _build_renewal_links(contracts_df: DataFrame) -> DataFrame:
    """Pair each `renewal` with its predecessor `renewed`, both as (product, contract_id)."""
    match_key = ["product", "customer_id", "currency", "day"]
    events_df = explode_contract_events(filter_renewable(contracts_df))
    window = SlicedWindow(events_df, [*match_key, "starts"], ["contract_id"])
    role_filters = {"renewal": col("starts"), "renewed": ~col("starts")}
    return (
        window.row_number(events_df, "turn")
        .groupBy(*match_key, "turn")
        .agg(
            *(
                F.max(when(condition, col("contract_id"))).alias(role)
                for role, condition in role_filters.items()
            )
        )
        .dropna(subset=list(role_filters))
        .select(
            *(
                struct("product", col(role).alias("contract_id")).alias(role)
                for role in role_filters
            )
        )
    )
