"""Report lineage: a catalog table of the balances and contracts that contribute to each line."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    inline,
    lit,
    struct,
    when,
)

from depositlens.defaults import CLOSING_DATE, OPENING_DATE
from depositlens.functions.dates import (
    DateLike,
    NamedDates,
    date_literal,
    distinct_dates,
    is_active,
    is_active_on_any,
)
from depositlens.functions.money import (
    REPORT_RATES,
    WIDE_AMOUNT_TYPE,
    Rates,
    is_home_currency,
    or_zero,
)
from depositlens.operators.joins import skew_safe_join
from depositlens.operators.rows import append, explode_variants
from depositlens.operators.snapshots import build_snapshot
from depositlens.plans.book import DEMAND, BALANCE_KEY, contracts
from depositlens.plans.report.layout import Section, in_section
from depositlens.plans.report.membership import HOLDER_KEY, build_line_attribution
from depositlens.plans.storage.loading import SOURCE_TABLES
from depositlens.sources.catalog_tables import (
    catalog_tables,
    publish_partitions,
    register_tables,
    get_or_create_store_database,
)
from depositlens.sources.schemas import Schema, conform_to_schema
from depositlens.sources.store import DatePartitionedTable, resolve_store_dir
from depositlens.sources.tables import BankTables

LINEAGE_SCHEMA: Schema = {
    "report_date": "date",
    "line_code": "string",
    "product": "string",
    "account_id": "string",
    "contract_id": "bigint",
    "currency": "string",
    "times_counted": "bigint",
    "amount_vnd": WIDE_AMOUNT_TYPE,
}


def catalog_report_lineage(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    database: str | None = None,
    opening: DateLike = OPENING_DATE,
    closing: DateLike = CLOSING_DATE,
    rates: Rates = REPORT_RATES,
) -> DataFrame:
    """Publish the balances and contracts that contribute to each report line as a catalog table.

    The five input tables are registered in `database` (by default named after the store), and the
    result is published there as `report_lineage`. A rerun overwrites only the partitions for its
    dates. If the inputs are already in a catalog, use `publish_lineage`.
    """
    store_dir = resolve_store_dir(spark, store_dir)
    database = get_or_create_store_database(spark, store_dir, database)
    input_tables = register_tables(spark, data_dir, database, SOURCE_TABLES)
    target_table = f"{database}.report_lineage"
    return publish_lineage(
        spark, input_tables, target_table, store_dir, [opening, closing], rates
    )


def publish_lineage(
    spark: SparkSession,
    input_tables: Mapping[str, str],
    target_table: str,
    store_dir: str,
    report_dates: Iterable[DateLike],
    rates: Rates = REPORT_RATES,
) -> DataFrame:
    """Overwrite the partitions of `target_table` for `report_dates` and return their rows.

    `input_tables` maps each of the five source tables to its name in the catalog.
    """
    dates = distinct_dates(report_dates)
    lineage_table = DatePartitionedTable(
        spark, f"{store_dir}/report_lineage", LINEAGE_SCHEMA, "report_date"
    )
    lineage_table.replace(
        build_lineage_entries(catalog_tables(spark, input_tables), dates, rates),
        dates.values(),
    )
    publish_partitions(lineage_table, target_table)
    date_filter = col("report_date").isin(*map(date_literal, dates.values()))
    return spark.table(target_table).where(date_filter).select(*LINEAGE_SCHEMA)


def build_lineage_entries(
    tables: BankTables, dates: NamedDates, rates: Rates
) -> DataFrame:
    """Build one row per date, balance or contract, and report line that it contributes to.

    Sections I and II count each holding once; III and IV count it once per owning customer record.
    Customer records are pre-aggregated to one row per holder, with at most one entry per template
    line, so accounts with many owners cause no join fan-out.
    """
    type_line = concat(lit("III."), "line_code")
    owner_line = when(in_section(Section.ORGANISATIONS), type_line).otherwise("IV")
    owner_lines = collect_list(_line_count_struct(owner_line, col("times"))).alias(
        "owner_lines"
    )
    holdings_df = skew_safe_join(
        _build_holdings_by_date(tables, dates),
        build_line_attribution(tables).groupBy(*HOLDER_KEY).agg(owner_lines),
        HOLDER_KEY,
    )

    section_prefix = when(col("product") == DEMAND, "I.").otherwise("II.")
    product_line = concat(section_prefix, when(is_home_currency(), "1").otherwise("2"))
    lines = concat(
        array(_line_count_struct(product_line, lit(1))),
        coalesce("owner_lines", array()),
    )
    exploded_dates = explode_variants(
        *(
            {"report_date": date_literal(day), "amount": col(name)}
            for name, day in dates.items()
        )
    )
    entries = (
        holdings_df.select("*", exploded_dates)
        .where(col("amount").isNotNull())
        .select("*", inline(lines))
        .withColumn("amount_vnd", rates.to_vnd("amount") * col("times_counted"))
    )
    return conform_to_schema(entries, LINEAGE_SCHEMA)


def _line_count_struct(line_code: Column, times_counted: Column) -> Column:
    return struct(
        line_code.alias("line_code"),
        times_counted.cast("bigint").alias("times_counted"),
    )


def _build_holdings_by_date(tables: BankTables, dates: NamedDates) -> DataFrame:
    """Union balances and contracts, with one amount column per date (null if not held then)."""
    balances = build_snapshot(tables.ledger, BALANCE_KEY, dates).withColumns(
        {
            name: when(col(name).isNotNull(), or_zero(f"{name}.balance"))
            for name in dates
        }
        | {"product": lit(DEMAND), "holder_id": col("account_id")}
    )
    active_contracts = contracts(tables).where(is_active_on_any(dates.values()))
    contract_amounts = active_contracts.withColumnRenamed(
        "customer_id", "holder_id"
    ).withColumns(
        {name: when(is_active(day), or_zero("amount")) for name, day in dates.items()}
    )
    return append(balances, contract_amounts).select(
        *HOLDER_KEY, *BALANCE_KEY, "contract_id", *dates
    )
