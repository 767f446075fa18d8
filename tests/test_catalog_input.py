"""Tests that jobs which track ledger files treat catalog tables and data directories alike."""

import pytest

from depositlens import catalog_tables, deposit_report
from depositlens.plans.ledger.transactions import transactions_by_recency
from depositlens.plans.report.incremental import report_from_snapshots
from depositlens.plans.storage.archive import ledger_archive
from depositlens.plans.storage.balances import month_end_snapshot_backfill
from depositlens.plans.storage.loading import SOURCE_TABLES
from depositlens.sources.catalog_tables import (
    register_tables,
    get_or_create_store_database,
)
from depositlens.sources.tables import open_tables
from tests.support.books import (
    WORKED_EXAMPLE,
    append_table_file,
    build_ledger_rows,
    write_dataset,
)
from tests.support.comparing import assert_matches_sql, to_multiset


def register_catalog_tables(spark, data_dir, store_dir):
    table_names = register_tables(
        spark, data_dir, get_or_create_store_database(spark, store_dir), SOURCE_TABLES
    )
    return catalog_tables(spark, table_names)


def open_tables_with_in_memory_ledger(spark, data_dir):
    tables = open_tables(spark, data_dir)
    return tables.with_ledger(
        spark.createDataFrame(tables.ledger.collect(), tables.ledger.schema)
    )


@pytest.mark.parametrize(
    "job", [transactions_by_recency, month_end_snapshot_backfill, ledger_archive]
)
def test_catalog_input_matches_reference_sql(spark, odd_book, store_dir, job):
    assert_matches_sql(
        job(spark, register_catalog_tables(spark, odd_book, store_dir)), job, odd_book
    )


def test_snapshots_ingest_file_appended_to_catalog_table(spark, tmp_path, store_dir):
    data_dir = write_dataset(tmp_path, WORKED_EXAMPLE)
    before = to_multiset(
        report_from_snapshots(
            spark, register_catalog_tables(spark, data_dir, store_dir), store_dir
        )
    )
    append_table_file(
        data_dir,
        "demand_ledger",
        build_ledger_rows(("LATE", "VND", "2023-12-30 09:00", "7000")),
    )
    after = to_multiset(
        report_from_snapshots(
            spark, register_catalog_tables(spark, data_dir, store_dir), store_dir
        )
    )
    assert before != after == to_multiset(deposit_report(spark, data_dir))


def test_recency_ranking_supports_in_memory_ledger(spark, odd_book):
    ranked_df = transactions_by_recency(
        spark, open_tables_with_in_memory_ledger(spark, odd_book)
    )
    assert_matches_sql(ranked_df, transactions_by_recency, odd_book)


@pytest.mark.parametrize("job", [report_from_snapshots, ledger_archive])
def test_incremental_jobs_reject_in_memory_ledger(spark, worked_book, job):
    with pytest.raises(ValueError, match="must be a table of files"):
        job(spark, open_tables_with_in_memory_ledger(spark, worked_book))
