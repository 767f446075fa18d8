"""Renewal prediction for savings contracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, datediff, log, log10, unix_date, when

from depositlens.defaults import CLOSING_DATE
from depositlens.functions.dates import DateLike, date_literal, month_end
from depositlens.functions.money import REPORT_RATES, Rates, is_home_currency, or_zero
from depositlens.models.classifier import smoothed_log_odds, with_predicted_probability
from depositlens.operators.joins import skew_safe_join
from depositlens.plans.contracts.renewals import (
    filter_renewable,
    explode_contract_events,
)
from depositlens.sources.tables import Source, open_tables

# Reference value for normalising amounts. Missing amounts are imputed with it.
_TYPICAL_AMOUNT_VND = 3e7


def renewal_model(
    spark: SparkSession,
    data_dir: Source,
    as_of: DateLike = CLOSING_DATE,
    months_ahead: int = 6,
    rates: Rates = REPORT_RATES,
) -> DataFrame:
    """Predict renewal probabilities for active savings contracts maturing within `months_ahead`.

    The model is trained on contracts that matured by `as_of`. Its features are the term, currency,
    amount and the customer's renewal history. `renewed` is the actual outcome according to the
    available data; contracts that start after `as_of` affect only that column.
    """
    as_of_date = date_literal(as_of)
    maturity = col("maturity_date")
    eligible = filter_renewable(open_tables(spark, data_dir).savings)
    in_scope = eligible.where(
        (col("start_date") <= as_of_date)
        & (maturity <= date_literal(month_end(as_of, months_ahead)))
    )
    with_outcomes = skew_safe_join(
        in_scope,
        _build_maturity_outcomes(eligible, as_of),
        ["customer_id", "currency", "maturity_date"],
    )

    has_amount = or_zero("amount") > 0
    features = [
        log(datediff(maturity, "start_date")),
        is_home_currency(),
        has_amount,
        when(has_amount, log10(rates.to_vnd("amount") / _TYPICAL_AMOUNT_VND)).otherwise(
            0
        ),
        smoothed_log_odds("past_renewals", "past_maturities", prior=0.5, weight=4),
    ]
    label = when(maturity <= as_of_date, col("renewed"))
    scored = with_predicted_probability(
        with_outcomes, features, label, "renewal_probability"
    )
    return scored.where(maturity > as_of_date).select(
        "contract_id", "renewed", "renewal_probability"
    )


def _build_maturity_outcomes(eligible: DataFrame, as_of: DateLike) -> DataFrame:
    """Return `renewed` and the customer's renewal history per customer, currency and maturity date.

    The history only counts maturities on earlier dates, up to and including `as_of`.
    """
    outcomes = (
        explode_contract_events(eligible)
        .groupBy("customer_id", "currency", col("day").alias("maturity_date"))
        .agg(
            F.max("starts").alias("renewed"), count_if(~col("starts")).alias("matured")
        )
        .where(col("matured") > 0)
    )
    history_window = (
        Window.partitionBy("customer_id")
        .orderBy(unix_date("maturity_date"))
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    observed = when(col("maturity_date") <= date_literal(as_of), col("matured"))
    counts = {
        "past_maturities": observed,
        "past_renewals": when(col("renewed"), observed),
    }
    return outcomes.withColumns(
        {n: or_zero(F.sum(c).over(history_window)) for n, c in counts.items()}
    )
