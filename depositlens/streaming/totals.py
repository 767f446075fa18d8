"""Report totals maintained incrementally from per-batch deltas, without a full recomputation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, when

from depositlens.defaults import CLOSING_DATE, OPENING_DATE
from depositlens.functions.columns import named
from depositlens.functions.dates import DateLike, as_date, is_active, period
from depositlens.functions.money import (
    AMOUNT_TYPE,
    REPORT_RATES,
    WIDE_AMOUNT_TYPE,
    Rates,
    is_home_currency,
    to_money,
    or_zero,
    sum_money,
)
from depositlens.operators.joins import skew_safe_join, join_aggregates_or_zero
from depositlens.operators.rows import append, create_literal_df
from depositlens.operators.snapshots import build_snapshot
from depositlens.operators.totals import pct_of_window_total
from depositlens.plans.book import BALANCE_KEY, contracts
from depositlens.sources.store import StoredTable, resolve_store_dir
from depositlens.sources.tables import open_tables
from depositlens.streaming.feeds import (
    AVAILABLE_NOW,
    StreamOptions,
    add_batch,
    run_foreach_batch,
    open_feeds,
    read_matching_rows,
)

_PERIODS = ("opening", "closing")
_CLASSIFICATION_COLUMNS = ("product", "customer_kind", "type_code")


def demand_lines(spark: SparkSession, store_dir: str) -> StoredTable:
    """Open the table holding the two lines of section I as of the last batch."""
    metric_schema = {
        f"{name}_{metric}": AMOUNT_TYPE
        for name in _PERIODS
        for metric in ("amount", "pct")
    }
    return StoredTable(
        spark, f"{store_dir}/demand_lines", {"line_no": "int", **metric_schema}
    )


def _open_contributions_table(spark: SparkSession, store_dir: str) -> StoredTable:
    """Open the table of each balance key's latest row at both dates and its last balance delta."""
    schema = {"account_id": "string", "currency": "string"}
    for name in _PERIODS:
        schema[name] = f"struct<txn_ts: timestamp_ntz, balance: {AMOUNT_TYPE}>"
        schema[f"{name}_change"] = WIDE_AMOUNT_TYPE
    return StoredTable(
        spark, f"{store_dir}/demand_contributions", schema, keys=BALANCE_KEY
    )


def stream_demand_by_currency(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    opening: DateLike = OPENING_DATE,
    closing: DateLike = CLOSING_DATE,
    rates: Rates = REPORT_RATES,
    pace: StreamOptions = AVAILABLE_NOW,
) -> DataFrame:
    """Incrementally update section I from the ledger feed, applying late rows to both dates."""
    store_dir = resolve_store_dir(spark, store_dir)
    dates = period(opening, closing)
    lines = demand_lines(spark, store_dir)
    contributions = _open_contributions_table(spark, store_dir)
    lines.pin_parameters(dates=dates, rates=rates)

    def process_batch(batch_df: DataFrame, batch_no: int) -> None:
        batch_snapshot = build_snapshot(batch_df, BALANCE_KEY, dates)
        updates = _compute_revised_contributions(
            batch_snapshot,
            read_matching_rows(contributions, batch_snapshot, BALANCE_KEY),
        )
        add_batch(contributions, updates, batch_no)
        lines.replace(
            _apply_deltas_to_lines(
                lines.read(), contributions.added_by(batch_no), rates
            ),
            batch_no,
        )

    run_foreach_batch(
        open_feeds(spark, data_dir, pace).ledger, process_batch, lines, pace
    )
    if lines.last_commit() is None:
        # A feed with no input files runs no batch, so return both lines as zero.
        return _apply_deltas_to_lines(lines.read(), contributions.read(), rates).select(
            *lines.schema
        )
    return lines.read()


def _compute_revised_contributions(
    batch_snapshot: DataFrame, stored_df: DataFrame
) -> DataFrame:
    previous_df = stored_df.select(
        *BALANCE_KEY, *(col(name).alias(f"old_{name}") for name in _PERIODS)
    )
    updated_columns = {}
    for name in _PERIODS:
        old = col(f"old_{name}")
        new = greatest(name, f"old_{name}")
        updated_columns |= {
            name: new,
            f"{name}_change": or_zero(new.balance) - or_zero(old.balance),
        }
    return skew_safe_join(
        batch_snapshot, previous_df, BALANCE_KEY, match_nulls=True
    ).withColumns(updated_columns)


def _apply_deltas_to_lines(
    current_lines: DataFrame, updates: DataFrame, rates: Rates
) -> DataFrame:
    deltas = updates.select(
        when(is_home_currency(), 1).otherwise(2).alias("line_no"),
        *(rates.to_vnd(f"{name}_change").alias(f"{name}_amount") for name in _PERIODS),
    )
    aggregations = {
        f"{name}_amount": to_money(sum_money(f"{name}_amount")) for name in _PERIODS
    }
    line_numbers = create_literal_df(
        current_lines.sparkSession, ["line_no"], [(1,), (2,)]
    )
    lines = join_aggregates_or_zero(
        line_numbers, append(current_lines, deltas), ["line_no"], aggregations
    )
    return lines.withColumns(
        {f"{name}_pct": pct_of_window_total(f"{name}_amount") for name in _PERIODS}
    )


def contract_class_totals(spark: SparkSession, store_dir: str) -> StoredTable:
    """Open the table of active contract totals per product and customer class as of the last batch."""
    schema = dict.fromkeys(_CLASSIFICATION_COLUMNS, "string")
    schema |= {"contract_count": "bigint", "amount_vnd": WIDE_AMOUNT_TYPE}
    return StoredTable(spark, f"{store_dir}/contract_class_totals", schema)


def stream_contracts_by_customer_class(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    as_of: DateLike = CLOSING_DATE,
    rates: Rates = REPORT_RATES,
    pace: StreamOptions = AVAILABLE_NOW,
) -> DataFrame:
    """Incrementally update the totals of active contracts per customer kind and enterprise type.

    A contract is counted once for each distinct class among its customer's records, and under a
    null class if the customer is unknown.
    """
    totals = contract_class_totals(spark, resolve_store_dir(spark, store_dir))
    totals.pin_parameters(as_of=as_date(as_of), rates=rates)
    customers = open_tables(spark, data_dir).customers
    customer_classes = customers.select(
        "customer_id", "customer_kind", "type_code"
    ).distinct()
    measures = {
        "contract_count": count("*"),
        "amount_vnd": sum_money(rates.to_vnd("amount")),
    }

    def process_batch(batch_df: DataFrame, batch_no: int) -> None:
        customer_totals = batch_df.groupBy("product", "customer_id").agg(
            *named(measures)
        )
        combined = append(
            totals.read(),
            skew_safe_join(customer_totals, customer_classes, ["customer_id"]),
        )
        totals.replace(
            combined.groupBy(*_CLASSIFICATION_COLUMNS).agg(
                *(F.sum(m).alias(m) for m in measures)
            ),
            batch_no,
        )

    run_foreach_batch(
        contracts(open_feeds(spark, data_dir, pace)).where(is_active(as_of)),
        process_batch,
        totals,
        pace,
    )
    return totals.read()
