"""Classification of customers as individuals or organisations from their account activity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    count,
    count_if,
    hour,
    lit,
    log,
    log1p,
    right,
    try_divide,
    weekday,
    when,
)

from depositlens.functions.columns import named
from depositlens.functions.money import REPORT_RATES, Rates, is_home_currency, or_zero
from depositlens.models.classifier import smoothed_log_odds, with_predicted_probability
from depositlens.operators.joins import skew_safe_join
from depositlens.plans.book import INDIVIDUAL, ORGANISATION
from depositlens.sources.tables import Source, open_tables

_SATURDAY = 5
_OFFICE_HOURS = (8, 16)


def customer_kind_model(
    spark: SparkSession, data_dir: Source, rates: Rates = REPORT_RATES
) -> DataFrame:
    """Estimate the probability that each customer with ledger rows is an organisation.

    Use this to classify customers whose kind is missing, invalid or conflicting. Features come
    only from the ledger: transaction count, day of week, time of day, currency and balance size.
    Customers whose ID ends in 0 or 5 are held out as the test set.
    """
    tables = open_tables(spark, data_dir)
    usage = _aggregate_account_usage(tables.ledger, rates)
    kind_flags = {
        kind: col("customer_kind").eqNullSafe(kind)
        for kind in (INDIVIDUAL, ORGANISATION)
    }
    customer_accounts = (
        tables.customers.where(col("customer_id").isNotNull())
        .groupBy("customer_id", "account_id")
        .agg(*(bool_and(flag).alias(kind) for kind, flag in kind_flags.items()))
    )
    known_kind = coalesce(*(when(bool_and(kind), kind) for kind in kind_flags))
    data_split = (
        when(col("known_kind").isNull(), "unknown")
        .when(right("customer_id", lit(1)).isin("0", "5"), "test")
        .otherwise("train")
    )
    customers = (
        skew_safe_join(customer_accounts, usage, ["account_id"])
        .groupBy("customer_id")
        .agg(
            known_kind.alias("known_kind"),
            *(F.sum(c).alias(c) for c in usage.columns[1:]),
        )
        .where(col("rows") > 0)
        .withColumn("data_split", data_split)
    )

    features = [
        log("rows"),
        smoothed_log_odds("on_weekends", "timed", prior=0.2, weight=5),
        smoothed_log_odds("in_office_hours", "timed", prior=0.7, weight=5),
        col("in_foreign_currency") / col("rows"),
        or_zero(try_divide("log_size", "valued")),
    ]
    label = when(col("data_split") == "train", col("known_kind") == ORGANISATION)
    scored = with_predicted_probability(customers, features, label, "org_probability")
    return scored.select("customer_id", "known_kind", "data_split", "org_probability")


def _aggregate_account_usage(ledger: DataFrame, rates: Rates) -> DataFrame:
    """Compute additive usage metrics per account, which can be rolled up to customer level."""
    measures = {
        "rows": count("*"),
        "timed": count("txn_ts"),
        "on_weekends": count_if(weekday("txn_ts") >= _SATURDAY),
        "in_office_hours": count_if(hour("txn_ts").between(*_OFFICE_HOURS)),
        "in_foreign_currency": count_if(~is_home_currency()),
        "valued": count("balance"),
        "log_size": F.sum(log1p(rates.to_vnd(F.abs("balance").cast("double")))),
    }
    return ledger.groupBy("account_id").agg(*named(measures))
