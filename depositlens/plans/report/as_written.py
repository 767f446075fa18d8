"""The report under its legacy rules, including known defects, for migration parity checks.

The legacy rules differ from the corrected ones as follows.

* The cutoff is the start of the day, so transactions during the report date are missed.
* Currencies other than VND, USD and EUR are dropped in I and II, and converted at par in III and IV.
* In I, each currency's total is multiplied by its balance count at the other report date.
* In II, USD and EUR have separate lines with the same label.
* III and IV count an account's latest row in any currency, unconverted, once per active contract.
* III aggregates by type name, looks up a line's total by substring match on its label, and
  duplicates every line; the duplicate has a zero opening amount.
* Headers show the opening total, rounded to whole VND, at both dates. IV is also in whole VND.
* Only III has percentages. Both use its opening amounts: the first is relative to the total of II,
  the second to the total of III.

Join fan-out is reproduced by multiplying by row counts instead of running the joins, so these
rules cost about as much as the corrected ones. The inflated amounts need 38 digits of precision.
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    greatest,
    lit,
    min_by,
    posexplode,
    when,
)

from depositlens.functions.columns import named
from depositlens.functions.dates import (
    Cutoff,
    DateLike,
    NamedDates,
    is_active,
    is_active_on_any,
    period,
)
from depositlens.functions.money import (
    WIDE_AMOUNT_TYPE,
    Rates,
    add_totals,
    or_zero,
    percent,
    sum_money,
    whole_vnd,
    wide,
)
from depositlens.operators.joins import skew_safe_join
from depositlens.operators.matching import with_matching_names
from depositlens.operators.rows import append
from depositlens.operators.snapshots import build_snapshot
from depositlens.operators.totals import window_total
from depositlens.operators.updates import update_where
from depositlens.plans.book import BALANCE_KEY, contracts
from depositlens.plans.report.layout import (
    ALL_SECTIONS,
    CURRENCY_LINES_AS_WRITTEN,
    LINE_KEY,
    REPORT_SCHEMA,
    Section,
    build_report_template,
    currency_line_code,
    with_report_line_numbers,
    in_section,
    is_header,
    is_type_line,
    is_section_total,
    build_type_lines,
)
from depositlens.plans.report.membership import (
    CONTRACT_PRODUCT_BY_SECTION,
    CUSTOMER_SECTIONS,
    members,
)
from depositlens.sources.schemas import conform_to_schema
from depositlens.sources.tables import BankTables

OTHER_DATE = {"opening": "closing", "closing": "opening"}

_FOREIGN_CURRENCIES = ("USD", "EUR")
_LEGACY_REPORT_SCHEMA = {
    **REPORT_SCHEMA,
    "opening_amount": WIDE_AMOUNT_TYPE,
    "closing_amount": WIDE_AMOUNT_TYPE,
}


def report(
    tables: BankTables, opening: DateLike, closing: DateLike, rates: Rates
) -> DataFrame:
    """Build the full legacy report with headers and percentages, ordered by line number."""
    totals = _compute_line_totals(tables, period(opening, closing), rates, ALL_SECTIONS)
    lines = with_headers_and_shares(
        with_report_line_numbers(populate_template(tables, totals))
    )
    return conform_to_schema(lines, _LEGACY_REPORT_SCHEMA).orderBy("line_no")


def build_section_lines(
    tables: BankTables,
    section: Section,
    opening: DateLike,
    closing: DateLike,
    rates: Rates,
) -> DataFrame:
    """Build one section's detail lines. In section III, `place` numbers each line's two copies."""
    totals = _compute_line_totals(tables, period(opening, closing), rates, [section])
    lines = _with_detail_amounts(
        populate_template(tables, totals, [section], headers=False)
    )
    return lines.select("place", "item", "opening_amount", "closing_amount")


def restrict_to_legacy_currencies(rates: Rates) -> Rates:
    """Return the rates for sections I and II, ignoring foreign currencies other than USD and EUR."""
    return Rates(
        {code: rates.foreign.get(code, rates.fallback) for code in _FOREIGN_CURRENCIES},
        fallback=0,
    )


def with_par_fallback(rates: Rates) -> Rates:
    """Return the rates for sections III and IV, which leave unlisted currencies unconverted."""
    return replace(restrict_to_legacy_currencies(rates), fallback=1)


def left_join_fanout(match_count: Column | str) -> Column:
    """Return the number of rows a left join produces for a row with `match_count` matches."""
    return greatest(match_count, lit(1))


def is_duplicate_type_line() -> Column:
    """Check whether a legacy template line is the second copy of an enterprise type line."""
    return is_type_line() & (col("place") == 2)


def populate_template(
    tables: BankTables,
    totals: DataFrame,
    sections: Collection[Section] = ALL_SECTIONS,
    *,
    headers: bool = True,
) -> DataFrame:
    """Populate the legacy template with the `opening` and `closing` totals for each line key."""
    template = build_report_template(
        tables, sections, headers=headers, currency_lines=CURRENCY_LINES_AS_WRITTEN
    )
    if Section.ORGANISATIONS not in sections:
        return skew_safe_join(template, totals, LINE_KEY).withColumns(
            {d: or_zero(d) for d in OTHER_DATE}
        )

    template = template.withColumn(
        "found_by", when(is_type_line(), template.item).otherwise(template.line_code)
    )
    lines = skew_safe_join(
        template,
        _rekey_totals_by_label(totals, tables.types),
        ["section_no", "found_by"],
    )
    positions = when(is_type_line(), lit([1, 2])).otherwise(array("place"))
    lines = lines.withColumns(
        {d: or_zero(d) for d in OTHER_DATE} | {"place": explode(positions)}
    )
    return update_where(lines, is_duplicate_type_line(), {"opening": lit(0)})


def with_headers_and_shares(lines: DataFrame) -> DataFrame:
    """Add detail amounts, header totals and percentages to a populated template."""

    def opening_total(section: Section) -> Column:
        return whole_vnd(
            window_total("opening", where=in_section(section) & ~is_header())
        )

    def pct_of_section(base_section: Section) -> Column:
        return (
            when(is_section_total(), 100)
            .when(
                in_section(Section.ORGANISATIONS),
                percent("opening", opening_total(base_section)),
            )
            .otherwise(0)
        )

    lines = _with_detail_amounts(lines).withColumns(
        {
            "section_total": whole_vnd(
                window_total("opening", ["section_no"], ~is_header())
            ),
            "opening_pct": pct_of_section(Section.CONTRACTS),
            "closing_pct": pct_of_section(Section.ORGANISATIONS),
        }
    )
    header_amounts = {f"{name}_amount": col("section_total") for name in OTHER_DATE}
    return update_where(lines, is_header(), header_amounts)


def _with_detail_amounts(lines: DataFrame) -> DataFrame:
    lines = lines.withColumns({f"{name}_amount": wide(name) for name in OTHER_DATE})
    rounded_amounts = {f"{name}_amount": whole_vnd(name) for name in OTHER_DATE}
    return update_where(lines, in_section(Section.INDIVIDUALS), rounded_amounts)


def _rekey_totals_by_label(totals: DataFrame, types: DataFrame) -> DataFrame:
    """Rekey section III totals by matching label, and all other totals by line code.

    Each label gets the summed totals of the longest type name it contains, considering only names
    that have a total.
    """
    labels = build_type_lines(types).select("section_no", "item").distinct()
    name_matches = with_matching_names(
        labels, "item", types.select("type_name")
    ).select(
        "section_no",
        "item",
        posexplode("matching_names").alias("name_rank", "type_name"),
    )
    label_mapping = name_matches.join(types, "type_name").select(
        "section_no", col("type_code").alias("line_code"), "item", "name_rank"
    )
    lookup_key = when(in_section(Section.ORGANISATIONS), col("item")).otherwise(
        totals.line_code
    )
    return (
        skew_safe_join(totals, label_mapping, LINE_KEY)
        .groupBy(
            "section_no",
            lookup_key.alias("found_by"),
            or_zero("name_rank").alias("name_rank"),
        )
        .agg(*(F.sum(name).alias(name) for name in OTHER_DATE))
        .groupBy("section_no", "found_by")
        .agg(*(min_by(name, "name_rank").alias(name) for name in OTHER_DATE))
    )


def _compute_line_totals(
    tables: BankTables, dates: NamedDates, rates: Rates, sections: Collection[Section]
) -> DataFrame:
    """Compute `opening` and `closing` totals per line key. The sections share one ledger shuffle."""
    section_dfs = []
    if Section.DEMAND in sections:
        section_dfs.append(
            _compute_demand_totals(tables, dates, restrict_to_legacy_currencies(rates))
        )
    if Section.CONTRACTS in sections:
        section_dfs.append(
            _compute_contract_totals(
                tables, dates, restrict_to_legacy_currencies(rates)
            )
        )
    if customer_sections := [
        section for section in CUSTOMER_SECTIONS if section in sections
    ]:
        section_dfs.append(
            _compute_customer_totals(
                tables, dates, with_par_fallback(rates), customer_sections
            )
        )
    return append(*section_dfs)


def _compute_demand_totals(
    tables: BankTables, dates: NamedDates, rates: Rates
) -> DataFrame:
    currency_totals = (
        build_snapshot(tables.ledger, BALANCE_KEY, dates, Cutoff.MIDNIGHT)
        .groupBy("currency")
        .agg(
            *(F.sum(f"{name}.balance").alias(name) for name in dates),
            *(count(name).alias(f"{name}_count") for name in dates),
        )
    )
    inflated_sums = {
        name: sum_money(rates.to_vnd(name) * left_join_fanout(f"{other}_count"))
        for name, other in OTHER_DATE.items()
    }
    totals = currency_totals.groupBy(currency_line_code().alias("line_code")).agg(
        *named(inflated_sums)
    )
    return totals.withColumn("section_no", lit(Section.DEMAND.value))


def _sum_active_amounts(dates: NamedDates, rates: Rates) -> list[Column]:
    amount = rates.to_vnd("amount")
    return [
        sum_money(amount, is_active(day)).alias(name) for name, day in dates.items()
    ]


def _compute_contract_totals(
    tables: BankTables, dates: NamedDates, rates: Rates
) -> DataFrame:
    return (
        contracts(tables)
        .where(is_active_on_any(dates.values()) & col("currency").isin(*rates.listed))
        .groupBy(col("currency").alias("line_code"))
        .agg(*_sum_active_amounts(dates, rates))
        .withColumn("section_no", lit(Section.CONTRACTS.value))
    )


def _compute_customer_totals(
    tables: BankTables, dates: NamedDates, rates: Rates, sections: Collection[Section]
) -> DataFrame:
    active_counts = (
        count_if(is_active(day)).alias(f"{name}_count") for name, day in dates.items()
    )
    contract_totals = (
        contracts(
            tables, [CONTRACT_PRODUCT_BY_SECTION[section] for section in sections]
        )
        .where(is_active_on_any(dates.values()))
        .groupBy("customer_id", "product")
        .agg(*_sum_active_amounts(dates, rates), *active_counts)
    )
    latest_balances = (
        build_snapshot(tables.ledger, BALANCE_KEY, dates, Cutoff.MIDNIGHT)
        .groupBy("account_id")
        .agg(*(F.max(name)["balance"].alias(f"{name}_balance") for name in dates))
    )
    records = skew_safe_join(
        members(tables, sections), contract_totals, ["customer_id", "product"]
    )
    contributions = {
        name: sum_money(
            add_totals(name, col(f"{name}_balance") * left_join_fanout(f"{name}_count"))
        )
        for name in dates
    }
    return (
        skew_safe_join(records, latest_balances, ["account_id"])
        .groupBy(*LINE_KEY)
        .agg(*named(contributions))
    )
