"""Map customer records to the report lines of sections III and IV.

Section III includes every record with a listed enterprise type, regardless of customer kind, and
uses its term contracts. Section IV includes every individual's record and uses its savings
contracts. Both also include the record's payment account. A record can belong to both sections,
and duplicate records are counted once per occurrence.
"""

from __future__ import annotations

from collections.abc import Collection
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit, when

from depositlens.operators.rows import explode_variants
from depositlens.plans.book import (
    DEMAND,
    INDIVIDUAL,
    SAVINGS,
    TERM,
    is_individual,
    with_type_count,
)
from depositlens.plans.report.layout import LINE_KEY, Section
from depositlens.sources.tables import BankTables

CONTRACT_PRODUCT_BY_SECTION = {
    Section.ORGANISATIONS: TERM,
    Section.INDIVIDUALS: SAVINGS,
}
CUSTOMER_SECTIONS = tuple(CONTRACT_PRODUCT_BY_SECTION)

HOLDER_KEY = ("product", "holder_id")


def members(
    tables: BankTables, sections: Collection[Section] = CUSTOMER_SECTIONS
) -> DataFrame:
    """Return one row per customer record and report line it contributes to.

    Each row contains the line key, the record's `customer_id` and `account_id`, and the contract
    `product` reported on that line.
    """
    customers_df = tables.customers
    section_rules = {}
    if Section.ORGANISATIONS in sections:
        customers_df = with_type_count(customers_df, tables.types)
        section_rules[Section.ORGANISATIONS] = (col("type_count") > 0, col("type_code"))
    if Section.INDIVIDUALS in sections:
        section_rules[Section.INDIVIDUALS] = (is_individual(), lit(INDIVIDUAL))
    line_variants = (
        {
            "section_no": lit(section.value),
            "line_code": when(is_member, line_code),
            "product": lit(CONTRACT_PRODUCT_BY_SECTION[section]),
        }
        for section, (is_member, line_code) in section_rules.items()
    )
    return (
        customers_df.where(
            reduce(or_, (is_member for is_member, _ in section_rules.values()))
        )
        .select(explode_variants(*line_variants), "customer_id", "account_id")
        .where(col("line_code").isNotNull())
    )


def build_line_attribution(
    tables: BankTables, sections: Collection[Section] = CUSTOMER_SECTIONS
) -> DataFrame:
    """Return how many `times` each (`product`, `holder_id`) balance counts on each report line."""
    holder_variants = explode_variants(
        {"product": lit(DEMAND), "holder_id": col("account_id")},
        {"product": col("product"), "holder_id": col("customer_id")},
    )
    return (
        members(tables, sections)
        .select(holder_variants, *LINE_KEY)
        .where(col("holder_id").isNotNull())
        .groupBy(*HOLDER_KEY, *LINE_KEY)
        .agg(count("*").alias("times"))
    )
