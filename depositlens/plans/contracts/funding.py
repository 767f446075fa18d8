"""Check whether a term contract could have been funded from its owner's demand deposits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    call_function,
    ceil,
    col,
    collect_list,
    count,
    get,
    lit,
    log2,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    when,
)

from depositlens.functions.calendars import DailyCalendar
from depositlens.functions.money import add_totals, or_zero, sum_where, wide
from depositlens.operators.bloom import build_bloom_predicate
from depositlens.operators.joins import join_many, skew_safe_join
from depositlens.operators.rows import append
from depositlens.operators.timelines import (
    get_latest_balance_per_slot,
    level_delta,
    cumulative_slot_window,
)
from depositlens.plans.book import BALANCE_KEY, get_account_holders
from depositlens.sources.scratch import materialize
from depositlens.sources.tables import BankTables, Source, open_tables

_OWNER_KEY = ("customer_id", "currency")
_TOTAL_COLUMNS = ("account_count", "prior_balance")


def balance_at_contract_start(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Return each term contract with its owner's demand balance as of the day before it started.

    The balance is summed over the owner's accounts in the contract's currency. If `covered` is
    true, the contract was probably funded by an internal transfer rather than new money.
    """
    tables = open_tables(spark, data_dir)
    calendar = DailyCalendar()
    prior_day_slot = when(
        col("start_date").isNotNull(), calendar.slot_of("start_date") - 1
    )
    term_df = tables.term.withColumn("slot", prior_day_slot)
    lookup_days_df = term_df.select(*_OWNER_KEY, "slot").dropna()

    # Union contracts and balances into one timeline per owner, with one row per day.
    deltas_df, snapshots_df = _build_account_contributions(
        tables, lookup_days_df.distinct(), calendar
    )
    is_snapshot = col("is_level")
    timeline_df = (
        append(
            lookup_days_df.withColumn("is_eve", lit(True)),
            deltas_df.withColumn("is_level", lit(False)),
            snapshots_df.withColumn("is_level", lit(True)),
        )
        .groupBy(*_OWNER_KEY, "slot")
        .agg(
            F.max("is_eve").alias("is_eve"),
            *(sum_where(name, is_snapshot).alias(name) for name in _TOTAL_COLUMNS),
            *(
                sum_where(name, ~is_snapshot).alias(f"{name}_change")
                for name in _TOTAL_COLUMNS
            ),
        )
        .withColumns(
            {
                n: add_totals(
                    n, F.sum(f"{n}_change").over(cumulative_slot_window(_OWNER_KEY))
                )
                for n in _TOTAL_COLUMNS
            }
        )
        .where(col("is_eve") & (col("account_count") > 0))
    )
    return skew_safe_join(term_df, timeline_df, [*_OWNER_KEY, "slot"]).select(
        "contract_id",
        or_zero("account_count").alias("account_count"),
        wide("prior_balance").alias("prior_balance"),
        (col("prior_balance") >= col("amount")).alias("covered"),
    )


def _build_account_contributions(
    tables: BankTables, lookup_days_df: DataFrame, calendar: DailyCalendar
) -> tuple[DataFrame, DataFrame]:
    """Return account contributions to owner totals as deltas or snapshots, whichever is fewer rows.

    A low-activity account emits one delta per day with transactions, regardless of how many
    contracts the owner has. A high-activity account emits one balance snapshot per lookup day of
    the owner, which avoids replicating its full history for every holder.
    """
    lookup_counts_df = lookup_days_df.groupBy(*_OWNER_KEY).agg(
        count("*").alias("eve_count")
    )
    accounts_df = skew_safe_join(
        get_account_holders(tables.customers),
        lookup_counts_df,
        ["customer_id"],
        "inner",
    )
    accounts_df = materialize(accounts_df, "wanted-accounts")
    histories_df = _build_balance_histories(tables.ledger, accounts_df, calendar)
    owner_histories_df = skew_safe_join(accounts_df, histories_df, BALANCE_KEY, "inner")
    is_low_activity = size("history") <= col("eve_count")

    entries_df = owner_histories_df.where(is_low_activity).select(
        *_OWNER_KEY, posexplode("history").alias("number", "step")
    )
    deltas_df = entries_df.select(
        *_OWNER_KEY,
        "step.slot",
        (col("number") == 0).cast("int").alias("account_count"),
        col("step.change").alias("prior_balance"),
    )

    probes_df = join_many(
        lookup_days_df,
        owner_histories_df.where(~is_low_activity).select("customer_id", *BALANCE_KEY),
        _OWNER_KEY,
    )
    as_of_df = skew_safe_join(probes_df, histories_df, BALANCE_KEY, "inner").withColumn(
        "step", _step_as_of_slot()
    )
    snapshots_df = as_of_df.select(
        *_OWNER_KEY,
        "slot",
        col("step").isNotNull().cast("int").alias("account_count"),
        col("step.balance").alias("prior_balance"),
    )
    return deltas_df, snapshots_df


def _build_balance_histories(
    ledger_df: DataFrame, accounts_df: DataFrame, calendar: DailyCalendar
) -> DataFrame:
    """Build a sorted `history` array for each (account, currency) pair in `accounts_df`.

    Each array has at most one entry per day, regardless of transaction volume. The ledger is
    pruned at scan time with a Bloom filter, because a join would make one task sort all the rows
    of a high-activity account. False positives may add a few extra pairs to the result.
    """
    has_key = col("account_id").isNotNull() & col("currency").isNotNull()
    transactions_df = ledger_df.where(
        has_key & build_bloom_predicate(accounts_df, BALANCE_KEY)
    )
    daily_balances_df = get_latest_balance_per_slot(
        transactions_df, BALANCE_KEY, calendar
    ).withColumn("change", level_delta("balance", BALANCE_KEY))
    history = sort_array(collect_list(struct("slot", "balance", "change")))
    return daily_balances_df.groupBy(*BALANCE_KEY).agg(history.alias("history"))


def _step_as_of_slot() -> Column:
    """Binary-search `history` for the last entry at or before `slot`; null if there is none."""

    def advance_index(index: Column, bit: Column) -> Column:
        candidate = index + call_function("shiftleft", lit(1), bit)
        return when(
            get("history", candidate)["slot"] <= col("slot"), candidate
        ).otherwise(index)

    bits = sequence(ceil(log2(size("history"))).cast("int"), lit(0))
    return get("history", aggregate(bits, lit(-1), advance_index))
