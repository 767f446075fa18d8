"""Account balances as of one or two report dates.

The balance as of a date comes from the latest ledger row per account and currency through the end
of that day. Timestamp ties are broken by the highest balance. A null latest balance stays null and
does not fall back to an earlier row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, lit, struct, to_date, when

from depositlens.defaults import CLOSING_DATE, OPENING_DATE
from depositlens.functions.columns import first_true_index, named
from depositlens.functions.dates import Cutoff, DateLike, date_literal, period
from depositlens.functions.money import (
    REPORT_RATES,
    Rates,
    to_money,
    or_zero,
    sum_money,
    wide,
)
from depositlens.operators.joins import skew_safe_join, join_aggregates_or_zero
from depositlens.operators.rows import explode_variants
from depositlens.operators.snapshots import (
    RECENCY_ORDER,
    latest,
    build_snapshot,
    build_snapshot_at_both_cutoffs,
    filter_as_of,
)
from depositlens.plans.book import (
    BALANCE_KEY,
    get_account_holders,
    compute_account_values,
    get_balances_as_of,
    sum_domestic_and_foreign,
)
from depositlens.sources.scratch import materialize
from depositlens.sources.tables import Source, open_tables

# Exclusive upper bounds of balance bands 2 to 4, in VND.
BAND_LIMITS = (10_000_000, 100_000_000, 1_000_000_000)


def latest_per_account_currency(
    spark: SparkSession,
    data_dir: Source,
    opening: DateLike = OPENING_DATE,
    closing: DateLike = CLOSING_DATE,
) -> DataFrame:
    """Return the latest balance per account and currency as of the opening and closing dates."""
    dates = period(opening, closing)
    unpivoted_dates = explode_variants(
        *({"period_name": lit(name), "row": col(name)} for name in dates)
    )
    return (
        build_snapshot(open_tables(spark, data_dir).ledger, BALANCE_KEY, dates)
        .select(*BALANCE_KEY, unpivoted_dates)
        .where(col("row").isNotNull())
        .select("period_name", *BALANCE_KEY, "row.*")
    )


def latest_per_account(
    spark: SparkSession, data_dir: Source, as_of: DateLike = CLOSING_DATE
) -> DataFrame:
    """Return each account's latest ledger row across currencies, using the legacy 00:00 cutoff."""
    ledger = filter_as_of(open_tables(spark, data_dir).ledger, as_of, Cutoff.MIDNIGHT)
    return latest(ledger, ["account_id"], [*RECENCY_ORDER, "currency"]).select(
        *BALANCE_KEY, *RECENCY_ORDER
    )


def balance_changes(
    spark: SparkSession,
    data_dir: Source,
    opening: DateLike = OPENING_DATE,
    closing: DateLike = CLOSING_DATE,
    rates: Rates = REPORT_RATES,
) -> DataFrame:
    """Return opening and closing balances per account and currency, with the change in VND."""
    opening_balance = or_zero("opening.balance")
    closing_balance = or_zero("closing.balance")
    movement = (
        when(col("opening").isNull(), "new")
        .when(closing_balance > opening_balance, "up")
        .when(closing_balance < opening_balance, "down")
        .otherwise("same")
    )
    return build_snapshot(
        open_tables(spark, data_dir).ledger, BALANCE_KEY, period(opening, closing)
    ).select(
        *BALANCE_KEY,
        opening_balance.alias("opening_balance"),
        closing_balance.alias("closing_balance"),
        wide(rates.to_vnd(closing_balance - opening_balance)).alias("change_vnd"),
        movement.alias("movement"),
    )


def balance_band_migration(
    spark: SparkSession,
    data_dir: Source,
    opening: DateLike = OPENING_DATE,
    closing: DateLike = CLOSING_DATE,
    rates: Rates = REPORT_RATES,
) -> DataFrame:
    """Summarise account migration between balance bands from the opening to the closing date.

    Band 0 holds accounts not yet in the ledger, band 1 those with a zero or negative balance, and
    bands 2 to 5 positive balances bucketed by `BAND_LIMITS`.
    """

    def assign_band(value: Column) -> Column:
        return first_true_index(
            [value.isNull(), value <= 0, *(value < limit for limit in BAND_LIMITS)], 0
        )

    def sum_balance_vnd(name: str) -> Column:
        return F.sum(
            when(col(name).isNotNull(), rates.to_vnd(or_zero(f"{name}.balance")))
        )

    dates = period(opening, closing)
    ledger = open_tables(spark, data_dir).ledger.where(col("account_id").isNotNull())
    return (
        build_snapshot(ledger, BALANCE_KEY, dates)
        .groupBy("account_id")
        .agg(*(sum_balance_vnd(name).alias(name) for name in dates))
        .groupBy(*(assign_band(col(name)).alias(f"{name}_band") for name in dates))
        .agg(
            count("*").alias("account_count"),
            *(sum_money(name).alias(f"{name}_vnd") for name in dates),
        )
    )


def dormant_accounts(
    spark: SparkSession,
    data_dir: Source,
    as_of: DateLike = CLOSING_DATE,
    idle_days: int = 180,
    rates: Rates = REPORT_RATES,
) -> DataFrame:
    """Return positive-balance accounts inactive for at least `idle_days`, with holder counts."""
    tables = open_tables(spark, data_dir)
    dormant = (
        compute_account_values(tables, as_of, rates)
        .select(
            "account_id",
            "last_txn_ts",
            datediff(date_literal(as_of), to_date("last_txn_ts")).alias("idle_days"),
            col("demand_vnd").alias("balance_vnd"),
        )
        .where(col("account_id").isNotNull())
        .where((col("idle_days") >= idle_days) & (col("balance_vnd") > 0))
    )
    holders = get_account_holders(tables.customers)
    return join_aggregates_or_zero(
        dormant, holders, ["account_id"], {"holder_count": count("*")}
    )


def cutoff_differences(
    spark: SparkSession,
    data_dir: Source,
    opening: DateLike = OPENING_DATE,
    closing: DateLike = CLOSING_DATE,
    rates: Rates = REPORT_RATES,
) -> DataFrame:
    """Return balances that differ between the start-of-day and end-of-day cutoffs."""
    dates = {str(day): day for day in period(opening, closing).values()}
    midnight_balance = or_zero("midnight.balance")
    day_end_balance = or_zero("day_end.balance")
    return (
        build_snapshot_at_both_cutoffs(
            open_tables(spark, data_dir).ledger, BALANCE_KEY, dates
        )
        .where(midnight_balance != day_end_balance)
        .select(
            "report_date",
            *BALANCE_KEY,
            midnight_balance.alias("midnight_balance"),
            day_end_balance.alias("day_end_balance"),
            wide(rates.to_vnd(day_end_balance - midnight_balance)).alias(
                "difference_vnd"
            ),
        )
    )


def ambiguous_latest_balances(
    spark: SparkSession, data_dir: Source, as_of: DateLike = CLOSING_DATE
) -> DataFrame:
    """Find accounts whose latest transactions share a timestamp but have conflicting balances.

    The report uses `high_balance`. `sequence_balance` is the result of breaking the tie by the
    highest transaction ID instead.
    """
    ledger = filter_as_of(open_tables(spark, data_dir).ledger, as_of)
    posting_key = [*BALANCE_KEY, "txn_ts"]
    txn_ts = col("txn_ts")
    balance = col("balance")
    # The first pass finds the few ambiguous keys, so the second only aggregates their rows.
    max_latest_balance = F.max(struct(txn_ts, balance))["balance"]
    min_latest_balance = F.max(struct(txn_ts, balance.isNull(), -balance, balance))[
        "balance"
    ]
    ambiguous_keys = (
        ledger.groupBy(*BALANCE_KEY)
        .agg(
            F.max(txn_ts).alias("txn_ts"),
            max_latest_balance.eqNullSafe(min_latest_balance).alias("agreed"),
        )
        .where(~col("agreed"))
        .select(posting_key)
    )
    return (
        skew_safe_join(
            ledger,
            materialize(ambiguous_keys, "ambiguous"),
            posting_key,
            "left_semi",
            match_nulls=True,
        )
        .groupBy(*posting_key, balance)
        .agg(F.max("txn_id").alias("txn_id"))
        .groupBy(posting_key)
        .agg(
            count("*").alias("balance_count"),
            F.min(balance).alias("low_balance"),
            F.max(balance).alias("high_balance"),
            F.max(struct("txn_id", balance))["balance"].alias("sequence_balance"),
        )
    )


def account_currency_split(
    spark: SparkSession,
    data_dir: Source,
    as_of: DateLike = CLOSING_DATE,
    rates: Rates = REPORT_RATES,
) -> DataFrame:
    """Return each account's contribution to the VND and foreign-currency lines of section I."""
    balances = get_balances_as_of(open_tables(spark, data_dir), as_of)
    return balances.groupBy("account_id").agg(
        *named(sum_domestic_and_foreign("balance", rates))
    )


def accounts_in_whole_vnd(
    spark: SparkSession,
    data_dir: Source,
    as_of: DateLike = CLOSING_DATE,
    rates: Rates = REPORT_RATES,
) -> DataFrame:
    """Round each account's value to whole VND for payout and report the rounding difference."""
    rounded_vnd = to_money("demand_vnd", scale=0)
    return compute_account_values(open_tables(spark, data_dir), as_of, rates).select(
        "account_id",
        "demand_vnd",
        rounded_vnd.alias("whole_vnd"),
        to_money(rounded_vnd - col("demand_vnd")).alias("rounding_vnd"),
    )
