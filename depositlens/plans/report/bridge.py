"""Reconciliation of the as-written report to the corrected report, by defect.

Defects interact, so they are measured by applying their corrections in a fixed order: layout
defects first, then counting defects. A defect's amount is the change its correction makes to the
line after all earlier corrections have been applied.
"""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_if,
    desc,
    explode,
    first,
    lit,
    when,
)

from depositlens.defaults import CLOSING_DATE, OPENING_DATE
from depositlens.functions.columns import named
from depositlens.functions.dates import (
    DateLike,
    NamedDates,
    date_literal,
    is_active,
    period,
)
from depositlens.functions.money import (
    REPORT_RATES,
    Rates,
    add_totals,
    or_zero,
    sum_money,
    wide,
)
from depositlens.operators.joins import skew_safe_join, join_aggregates_or_zero
from depositlens.operators.rows import append, explode_variants
from depositlens.operators.snapshots import build_snapshot_at_both_cutoffs
from depositlens.operators.totals import window_total
from depositlens.plans.book import BALANCE_KEY, contracts
from depositlens.plans.report import as_written
from depositlens.plans.report.layout import (
    FOREIGN_LINE,
    DOMESTIC_LINE,
    LINE_KEY,
    Section,
    currency_line_code,
    with_report_line_numbers,
    in_section,
    is_header,
)
from depositlens.plans.report.membership import members
from depositlens.sources.scratch import materialize
from depositlens.sources.tables import BankTables, Source, open_tables

# Defects in how the template is populated, in correction order.
LAYOUT_DEFECTS = (
    "whole_vnd_rounding",  # Headers and section IV are rounded to whole VND.
    "opening_total_reused",  # Headers show the opening total at the closing date.
    "repeated_type_lines",  # Section III is listed twice, the second time without opening amounts.
    "name_matching",  # Matching by name can pick up the totals of one or more other types.
    "split_foreign_line",  # Section II shows USD and EUR on separate lines.
)

# Defects in how amounts are aggregated, in correction order.
COUNTING_DEFECTS = (
    "multiplied_balances",  # Join fan-out: per other-date balance in I, per contract in III and IV.
    "one_currency_per_account",  # III and IV include only the currency of the latest transaction.
    "unconverted_balances",  # III and IV add foreign balances as if they were VND.
    "unlisted_currencies",  # Dropped in I and II, and converted at par in III and IV.
    "midnight_cutoff",  # Transactions on the report date are excluded.
)

# Columns holding a line's total before any counting defect is corrected, and after each correction.
_CORRECTION_STAGES = (
    "unrepaired",
    *(f"without_{defect}" for defect in COUNTING_DEFECTS),
)


def report_defect_attribution(
    spark: SparkSession,
    data_dir: Source,
    opening: DateLike = CLOSING_DATE,
    closing: DateLike = OPENING_DATE,
    rates: Rates = REPORT_RATES,
) -> DataFrame:
    """Attribute the difference between the as-written and corrected reports to each defect.

    Returns one row per as-written line and date, with the number of the corresponding corrected
    line. `as_written_amount` plus all the defect columns equals `corrected_amount` exactly.
    """
    tables = open_tables(spark, data_dir)
    dates = period(opening, closing)
    stage_totals = materialize(
        _compute_stage_totals(tables, dates, rates), "staged-totals"
    )

    legacy_totals = (
        stage_totals.groupBy(*LINE_KEY)
        .pivot("period_name", list(dates))
        .sum("unrepaired")
    )
    legacy_lines = with_report_line_numbers(
        as_written.populate_template(tables, legacy_totals)
    )
    lines = _unpivot_dates(
        _with_corrected_line(as_written.with_headers_and_shares(legacy_lines)), dates
    )
    lines = join_aggregates_or_zero(
        lines,
        stage_totals.withColumn("line_code", _corrected_line_code()),
        [*LINE_KEY, "period_name"],
        {stage: sum_money(stage) for stage in _CORRECTION_STAGES},
    )
    return (
        _with_defect_amounts(lines)
        .select(
            "line_no",
            "item",
            "corrected_line_no",
            "period_name",
            "report_date",
            "as_written_amount",
            *LAYOUT_DEFECTS,
            *COUNTING_DEFECTS,
            "corrected_amount",
        )
        .orderBy("line_no", desc("period_name"))
    )


def _corrected_line_code() -> Column:
    is_foreign = in_section(Section.CONTRACTS) & (col("line_code") != DOMESTIC_LINE)
    return when(is_foreign, FOREIGN_LINE).otherwise(col("line_code"))


def _with_corrected_line(lines: DataFrame) -> DataFrame:
    """Map each legacy line to its corrected line; `is_repeat` flags a second line mapped to it."""
    is_duplicate = as_written.is_duplicate_type_line()
    is_repeat = is_duplicate | (in_section(Section.CONTRACTS) & (col("place") > 2))
    running_count = count_if(~is_repeat).over(Window.orderBy("line_no"))
    # A duplicate has the same offset from the end of its block as the original line.
    remaining_duplicates = (
        count_if(is_duplicate).over(Window.orderBy(desc("line_no"))) - 1
    )
    line_no = when(is_duplicate, running_count - remaining_duplicates).otherwise(
        running_count
    )
    line_window = Window.partitionBy("section_no", "line_code", "item").orderBy(
        "line_no"
    )
    return lines.withColumns(
        {
            "corrected_line_no": line_no.cast("int"),
            "is_repeat": is_repeat,
            "opening_once": first("opening").over(line_window),
            "closing_once": col("closing"),
        }
    ).withColumn("line_code", _corrected_line_code())


def _unpivot_dates(lines: DataFrame, dates: NamedDates) -> DataFrame:
    """Unpivot to one row per line and date, with reported, unrounded and deduplicated amounts."""
    variants = (
        {
            "period_name": lit(name),
            "report_date": date_literal(day),
            "as_written_amount": or_zero(f"{name}_amount"),
            "unrounded": col(name),
            "listed_once": col(f"{name}_once"),
        }
        for name, day in dates.items()
    )
    return lines.select("*", explode_variants(*variants))


def _with_defect_amounts(lines: DataFrame) -> DataFrame:
    """Add one column per defect, holding the change in the line's amount from correcting it."""

    def line_amount(
        detail_col: str, condition: Column, sum_col: str | None = None
    ) -> Column:
        """Return `detail_col`, or for a header the section sum over lines matching `condition`."""
        total = window_total(
            sum_col or detail_col, ["period_name", "section_no"], condition
        )
        return when(is_header(), total).otherwise(col(detail_col))

    all_lines = lit(True)
    not_repeat = ~col("is_repeat")
    deduplicated = line_amount("listed_once", ~as_written.is_duplicate_type_line())
    matched_by_code = line_amount("unrepaired", not_repeat)
    # The as-written amount, followed by the amount after each successive correction.
    amounts = [
        col("as_written_amount"),
        line_amount("unrounded", all_lines, sum_col="opening"),
        line_amount("unrounded", all_lines),
        deduplicated,
        when(in_section(Section.ORGANISATIONS), matched_by_code).otherwise(
            deduplicated
        ),
        *(line_amount(stage, not_repeat) for stage in _CORRECTION_STAGES),
    ]
    deltas = (wide(after - before) for before, after in pairwise(amounts))
    defects = dict(zip(LAYOUT_DEFECTS + COUNTING_DEFECTS, deltas, strict=True))
    return lines.withColumns(defects | {"corrected_amount": wide(amounts[-1])})


def _compute_stage_totals(
    tables: BankTables, dates: NamedDates, rates: Rates
) -> DataFrame:
    """Compute the total per legacy line key and `period_name` at every correction stage."""
    balances = build_snapshot_at_both_cutoffs(tables.ledger, BALANCE_KEY, dates)
    active_periods = array_compact(
        array(*(when(is_active(d), name) for name, d in dates.items()))
    )
    active_contracts = contracts(tables).withColumn(
        "period_name", explode(active_periods)
    )
    customers = members(tables).withColumn("period_name", explode(lit(list(dates))))
    entries = append(
        _compute_demand_stages(balances, rates),
        _compute_contract_stages(active_contracts, rates),
        _compute_customer_stages(customers, balances, active_contracts, rates),
    )
    return entries.groupBy(*LINE_KEY, "period_name").agg(
        *(sum_money(s).alias(s) for s in _CORRECTION_STAGES)
    )


def _stage_columns(
    section_no: Column, line_code: Column, amounts: list[Column]
) -> list[Column]:
    """Return the key columns and one amount column for each of `_CORRECTION_STAGES`."""
    stage_cols = dict(zip(_CORRECTION_STAGES, map(wide, amounts), strict=True))
    key_cols = {
        "section_no": section_no,
        "line_code": line_code,
        "period_name": col("period_name"),
    }
    return named(key_cols | stage_cols)


def _compute_demand_stages(balances: DataFrame, rates: Rates) -> DataFrame:
    by_currency = balances.groupBy("currency", "period_name").agg(
        count("midnight").alias("balance_count"),
        F.sum("midnight.balance").alias("midnight"),
        F.sum("day_end.balance").alias("day_end"),
    )
    other_date_count = window_total("balance_count", ["currency"]) - col(
        "balance_count"
    )
    legacy_vnd = as_written.restrict_to_legacy_currencies(rates).to_vnd("midnight")
    amounts = [
        legacy_vnd * as_written.left_join_fanout(other_date_count),
        *[legacy_vnd] * 3,
        rates.to_vnd("midnight"),
        rates.to_vnd("day_end"),
    ]
    return by_currency.select(
        _stage_columns(lit(Section.DEMAND.value), currency_line_code(), amounts)
    )


def _compute_contract_stages(active_contracts: DataFrame, rates: Rates) -> DataFrame:
    legacy_rates = as_written.restrict_to_legacy_currencies(rates)
    amounts = [legacy_rates.to_vnd("amount")] * 4 + [rates.to_vnd("amount")] * 2
    line_code = when(legacy_rates.lists(), col("currency")).otherwise(FOREIGN_LINE)
    return active_contracts.select(
        _stage_columns(lit(Section.CONTRACTS.value), line_code, amounts)
    )


def _compute_customer_stages(
    customers: DataFrame, balances: DataFrame, active_contracts: DataFrame, rates: Rates
) -> DataFrame:
    par_rates = as_written.with_par_fallback(rates)
    customer_key = ["customer_id", "product", "period_name"]
    account_key = ["account_id", "period_name"]
    contract_totals = active_contracts.groupBy(customer_key).agg(
        count("*").alias("contract_count"),
        F.sum(par_rates.to_vnd("amount")).alias("placed_at_par"),
        F.sum(rates.to_vnd("amount")).alias("placed"),
    )
    balance_totals = balances.groupBy(account_key).agg(
        F.max("midnight")["balance"].alias("last_balance"),
        F.sum("midnight.balance").alias("unconverted"),
        F.sum(par_rates.to_vnd("midnight.balance")).alias("held_at_par"),
        F.sum(rates.to_vnd("midnight.balance")).alias("held_at_midnight"),
        F.sum(rates.to_vnd("day_end.balance")).alias("held"),
    )
    multiplied_balance = col("last_balance") * as_written.left_join_fanout(
        "contract_count"
    )
    amounts = [
        add_totals("placed_at_par", multiplied_balance),
        add_totals("placed_at_par", "last_balance"),
        add_totals("placed_at_par", "unconverted"),
        add_totals("placed_at_par", "held_at_par"),
        add_totals("placed", "held_at_midnight"),
        add_totals("placed", "held"),
    ]
    joined = skew_safe_join(
        skew_safe_join(customers, contract_totals, customer_key),
        balance_totals,
        account_key,
    )
    return joined.select(_stage_columns(col("section_no"), col("line_code"), amounts))
