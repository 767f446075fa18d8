"""Tests that published lineage reconciles with the report and reruns overwrite it per date."""

from datetime import date
from uuid import uuid4

import pytest
from pyspark.sql import functions as F

from depositlens import REPORT_RATES, Rates, catalog_tables, deposit_report
from depositlens.defaults import CLOSING_DATE, OPENING_DATE
from depositlens.plans.report.lineage import catalog_report_lineage, publish_lineage
from depositlens.plans.storage.loading import (
    SOURCE_TABLES,
    load_bank_tables,
    get_loaded_data_dir,
)
from depositlens.sources.catalog_tables import create_database, register_tables
from depositlens.sources.schemas import SchemaError
from tests.support.books import build_ledger_rows, add_row_numbers, write_dataset
from tests.support.comparing import assert_matches_sql, to_multiset, collect_rows
from tests.support.stopping import stopped_at


@pytest.fixture
def database(spark, tmp_path_factory):
    name = f"bank_{uuid4().hex}"
    create_database(spark, name, str(tmp_path_factory.mktemp("database")))
    return name


def test_holding_is_counted_once_per_owner_record(spark, tmp_path):
    dataset = {
        "demand_ledger": build_ledger_rows(
            ("A", "USD", "2024-06-30 23:00", "2"), (None, None, "2024-01-01", None)
        ),
        "savings_deposits": add_row_numbers(
            ("C", "VND", "7", "2024-01-01", "2025-01-01")
        ),
        "term_deposits": add_row_numbers(
            ("C", "VND", "30", "2023-12-31", "2024-06-30")
        ),
        "customers": [("C", "A", "CN", "LTD", None)] * 2
        + [("D", "A", "DN", "LTD", None)],
        "enterprise_types": [(1, "LTD", "Ltd"), (2, "LTD", "Limited")],
    }
    assert to_multiset(
        catalog_report_lineage(spark, write_dataset(tmp_path, dataset))
    ) == to_multiset(
        [
            (OPENING_DATE, "II.1", "term", None, 1, "VND", 1, 30),
            (OPENING_DATE, "III.LTD", "term", None, 1, "VND", 2, 60),
            (CLOSING_DATE, "I.2", "demand", "A", None, "USD", 1, 50_000),
            (CLOSING_DATE, "I.2", "demand", None, None, None, 1, 0),
            (CLOSING_DATE, "II.1", "savings", None, 1, "VND", 1, 7),
            (CLOSING_DATE, "III.LTD", "demand", "A", None, "USD", 3, 150_000),
            (CLOSING_DATE, "IV", "demand", "A", None, "USD", 2, 100_000),
            (CLOSING_DATE, "IV", "savings", None, 1, "VND", 2, 14),
        ]
    )


def test_rerun_overwrites_only_requested_dates(spark, worked_book, database, store_dir):
    def get_foreign_demand_totals():
        lineage_df = spark.table(target_table).where("line_code = 'I.2'")
        return dict(
            collect_rows(lineage_df.groupBy("report_date").agg(F.sum("amount_vnd")))
        )

    input_tables = register_tables(spark, worked_book, database, SOURCE_TABLES)
    target_table = f"{database}.trace"
    publish_lineage(
        spark, input_tables, target_table, store_dir, [OPENING_DATE, CLOSING_DATE]
    )
    report_line = deposit_report(spark, catalog_tables(spark, input_tables)).collect()[
        2
    ]
    assert get_foreign_demand_totals() == {
        OPENING_DATE: report_line.opening_amount,
        CLOSING_DATE: report_line.closing_amount,
    }

    par_rates = Rates(dict.fromkeys(REPORT_RATES.foreign, 1), 1)
    rerun_dates = [CLOSING_DATE, date(2000, 1, 1)]
    with stopped_at("report_lineage/commit_no=1"):
        publish_lineage(
            spark, input_tables, target_table, store_dir, rerun_dates, par_rates
        )
    assert get_foreign_demand_totals()[CLOSING_DATE] == report_line.closing_amount
    publish_lineage(
        spark, input_tables, target_table, store_dir, rerun_dates, par_rates
    )
    assert get_foreign_demand_totals() == {
        OPENING_DATE: report_line.opening_amount,
        CLOSING_DATE: 330,
    }


def test_input_tables_are_reregistered_with_partitions(
    spark, worked_book, odd_book, database, store_dir
):
    catalog_report_lineage(spark, odd_book, store_dir, database)
    load_bank_tables(spark, worked_book, store_dir)
    result_df = catalog_report_lineage(
        spark, get_loaded_data_dir(spark, store_dir), store_dir, database
    )
    assert_matches_sql(result_df, catalog_report_lineage, worked_book)


def test_schema_error_names_missing_table_or_column(
    spark, worked_book, database, tmp_path
):
    with pytest.raises(SchemaError, match="demand_ledger is missing"):
        catalog_report_lineage(spark, str(tmp_path))
    with pytest.raises(SchemaError, match=f"no table {database}.clients"):
        catalog_tables(spark, {"customers": f"{database}.clients"})
    (customers_table,) = register_tables(
        spark, worked_book, database, ["customers"]
    ).values()
    spark.table(customers_table).drop("type_code").write.saveAsTable(
        f"{database}.clients"
    )
    with pytest.raises(SchemaError, match="type_code is missing"):
        catalog_tables(spark, {"customers": f"{database}.clients"})


def test_unrelated_table_with_same_name_is_not_overwritten(
    spark, worked_book, database
):
    spark.range(3).write.saveAsTable(f"{database}.demand_ledger")
    with pytest.raises(ValueError, match="taken by another table"):
        catalog_report_lineage(spark, worked_book, database=database)
    assert spark.table(f"{database}.demand_ledger").count() == 3
