"""The corrected report, whose figures reconcile.

Each date uses an end-of-day cutoff, all currencies are converted with one set of rates, and each
balance and contract is counted once per line and owning customer record. The ledger, contracts
and customers are read once, regardless of the number of sections and dates.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from depositlens.functions.calendars import Calendar
from depositlens.functions.dates import DateLike, NamedDates, period
from depositlens.functions.money import (
    Rates,
    to_money,
    or_zero,
    percent,
    sum_where,
    wide,
)
from depositlens.operators.joins import skew_safe_join
from depositlens.operators.rows import append
from depositlens.operators.timelines import (
    get_latest_balance_per_slot,
    level_delta,
    explode_interval_boundaries,
    compute_running_totals,
)
from depositlens.operators.totals import window_total
from depositlens.plans.book import (
    DEMAND,
    BALANCE_KEY,
    PRODUCTS,
    SAVINGS,
    TERM,
    contracts,
    holdings,
)
from depositlens.plans.report.layout import (
    ALL_SECTIONS,
    LINE_KEY,
    REPORT_SCHEMA,
    Section,
    build_report_template,
    currency_line_code,
    with_report_line_numbers,
    is_header,
    is_section_total,
)
from depositlens.plans.report.membership import (
    CUSTOMER_SECTIONS,
    HOLDER_KEY,
    build_line_attribution,
)
from depositlens.sources.schemas import conform_to_schema
from depositlens.sources.tables import BankTables

_PRODUCTS_BY_SECTION = {
    Section.DEMAND: {DEMAND},
    Section.CONTRACTS: {SAVINGS, TERM},
    Section.ORGANISATIONS: {DEMAND, TERM},
    Section.INDIVIDUALS: {DEMAND, SAVINGS},
}


def report(
    tables: BankTables,
    opening: DateLike,
    closing: DateLike,
    rates: Rates,
    sections: Collection[Section] = ALL_SECTIONS,
) -> DataFrame:
    """Build the given report sections with headers and percentages, ordered by line number."""
    dates = period(opening, closing)
    lines = with_report_line_numbers(populate_template(tables, dates, rates, sections))
    return conform_to_schema(
        with_headers_and_shares(lines, list(dates)), REPORT_SCHEMA
    ).orderBy("line_no")


def section_lines(
    tables: BankTables,
    section: Section,
    opening: DateLike,
    closing: DateLike,
    rates: Rates,
) -> DataFrame:
    """Return the detail lines of one section, numbered from 1."""
    dates = period(opening, closing)
    lines = with_report_line_numbers(
        populate_template(tables, dates, rates, [section], headers=False)
    )
    amounts = (to_money(name).alias(f"{name}_amount") for name in dates)
    return lines.select("line_no", "item", *amounts).orderBy("line_no")


def populate_template(
    tables: BankTables,
    dates: NamedDates,
    rates: Rates,
    sections: Collection[Section] = ALL_SECTIONS,
    *,
    headers: bool = True,
) -> DataFrame:
    """Populate the report template with one amount column per named date. Headers are set to 0."""
    holdings_df = holdings(tables, dates, _get_section_products(sections))
    return populate_template_from_holdings(
        tables, holdings_df, list(dates), rates, sections, headers=headers
    )


def populate_template_from_holdings(
    tables: BankTables,
    holdings_df: DataFrame,
    amount_cols: Sequence[str],
    rates: Rates,
    sections: Collection[Section] = ALL_SECTIONS,
    *,
    headers: bool = True,
) -> DataFrame:
    """Like `populate_template`, for any unconverted `amount_cols` of `holdings`-style rows."""
    totals = _sum_by_line(tables, holdings_df, amount_cols, rates, sections)
    lines = skew_safe_join(
        build_report_template(tables, sections, headers=headers), totals, LINE_KEY
    )
    return lines.withColumns({name: wide(or_zero(name)) for name in amount_cols})


def build_line_history(
    tables: BankTables,
    calendar: Calendar,
    rates: Rates,
    sections: Collection[Section] = ALL_SECTIONS,
) -> DataFrame:
    """Compute `<product>_vnd` and `total_vnd` for each template line key and `slot`."""
    products = _get_section_products(sections)
    holding_changes = _compute_holding_changes(tables, calendar, products)
    line_changes = _sum_by_line(
        tables, holding_changes, ["change"], rates, sections, by=["product", "slot"]
    )
    measures = {f"{p}_vnd": sum_where("change", col("product") == p) for p in products}
    measures["total_vnd"] = F.sum("change")
    keys = build_report_template(tables, sections).select(*LINE_KEY).distinct()
    running_totals = compute_running_totals(
        keys, line_changes, LINE_KEY, calendar, measures
    )
    return running_totals.withColumns({name: wide(name) for name in measures})


def with_headers_and_shares(
    lines: DataFrame, amount_cols: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Add the output columns `x_amount` and `x_pct` for each detail amount column `x`.

    `by` lists the partition columns to use when the DataFrame contains several reports.
    """
    totals = {
        f"{name}_total": window_total(name, [*by, "section_no"]) for name in amount_cols
    }
    output_cols = {}
    for name, total in zip(amount_cols, totals, strict=True):
        amount = when(is_header(), col(total)).otherwise(col(name))
        share = when(is_section_total(), 100).otherwise(percent(name, total))
        output_cols |= {f"{name}_amount": to_money(amount), f"{name}_pct": share}
    return lines.withColumns(totals).withColumns(output_cols)


def _get_section_products(sections: Collection[Section]) -> list[str]:
    return [
        p
        for p in PRODUCTS
        if any(p in _PRODUCTS_BY_SECTION[section] for section in sections)
    ]


def _compute_holding_changes(
    tables: BankTables, calendar: Calendar, products: Sequence[str]
) -> DataFrame:
    """Like `holdings`, but return the unconverted `change` per `slot` instead of amounts."""
    dfs = []
    if DEMAND in products:
        dfs.append(
            get_latest_balance_per_slot(
                tables.ledger, BALANCE_KEY, calendar
            ).withColumns(
                {
                    "product": lit(DEMAND),
                    "holder_id": col("account_id"),
                    "change": level_delta("balance", BALANCE_KEY),
                }
            )
        )
    if contract_products := [product for product in products if product != DEMAND]:
        dfs.append(
            explode_interval_boundaries(
                contracts(tables, contract_products), calendar
            ).withColumns(
                {"holder_id": col("customer_id"), "change": col("amount") * col("sign")}
            )
        )
    return append(*(df.select(*HOLDER_KEY, "currency", "slot", "change") for df in dfs))


def _sum_by_line(
    tables: BankTables,
    holdings_df: DataFrame,
    amount_cols: Sequence[str],
    rates: Rates,
    sections: Collection[Section],
    by: Sequence[str] = (),
) -> DataFrame:
    """Convert `amount_cols` to VND and sum them by line key and the `by` columns.

    Amounts not attributed to any line of section III or IV are summed under a null key, which
    matches no line.
    """
    is_demand = col("product") == DEMAND
    product_section = when(is_demand, Section.DEMAND.value).otherwise(
        Section.CONTRACTS.value
    )
    sums = [F.sum(name).alias(name) for name in amount_cols]
    entries = holdings_df.withColumns(
        {"section_no": product_section, "line_code": currency_line_code()}
        | {name: rates.to_vnd(name) for name in amount_cols}
    )
    if any(section in CUSTOMER_SECTIONS for section in sections):
        # Pre-aggregate both sides per holder so that customers with many contracts and accounts
        # with many owners do not skew the join. The outer join avoids filter pushdown into the
        # holdings, which lets both halves of the report reuse the same shuffle.
        per_holder = entries.groupBy(*dict.fromkeys([*HOLDER_KEY, *LINE_KEY, *by])).agg(
            *sums
        )
        attributed = per_holder.drop(*LINE_KEY).join(
            build_line_attribution(tables, sections), list(HOLDER_KEY), "left"
        )
        entries = attributed.withColumns(
            {name: col(name) * col("times") for name in amount_cols}
        )
        if any(section not in CUSTOMER_SECTIONS for section in sections):
            entries = append(entries, per_holder)
    return entries.groupBy(*LINE_KEY, *by).agg(*sums)
