"""Tests that closing a period preserves every row exactly once across reruns and interruptions."""

from datetime import date

import pytest

from depositlens import deposit_report, open_tables
from depositlens.plans.storage.archive import ArchivedLedger, ledger_archive
from depositlens.sources.schemas import LEDGER_SCHEMA
from tests.support.books import append_table_file, build_ledger_rows, write_dataset
from tests.support.comparing import assert_matches_sql, to_multiset, collect_rows
from tests.support.stopping import stopped_at


def assert_matches_ledger(store, data_dir):
    combined_df = store.live().union(store.archive()).select(*LEDGER_SCHEMA)
    assert to_multiset(combined_df) == to_multiset(
        open_tables(store.spark, data_dir).ledger
    )


def test_carries_forward_all_rows_tied_for_latest_before_cutoff(spark, tmp_path):
    ledger = build_ledger_rows(
        ("A", "VND", "2023-11-01 09:00", "1"),
        ("A", "VND", "2023-12-30 23:59:59.999999", "20"),
        ("A", "VND", "2023-12-30 23:59:59.999999", None),
        ("A", "VND", "2023-12-31 00:00", "300"),
        ("A", "VND", None, "4000"),
        (None, None, "1900-01-01 00:00", "5"),
        (None, None, "1900-01-02 00:00", None),
    )
    assert to_multiset(
        ledger_archive(spark, write_dataset(tmp_path, {"demand_ledger": ledger}))
    ) == to_multiset(
        [
            ("archived", date(2023, 11, 1), "VND", 1, 1, 1),
            ("carried", date(2023, 12, 1), "VND", 2, 1, 20),
            ("current", date(2023, 12, 1), "VND", 1, 1, 300),
            ("undated", None, "VND", 1, 1, 4000),
            ("archived", date(1900, 1, 1), None, 1, 0, 5),
            ("carried", date(1900, 1, 1), None, 1, 0, 0),
        ]
    )


def test_later_close_recovers_from_interruption_and_preserves_report(
    spark, odd_book, store_dir
):
    store = ArchivedLedger(spark, store_dir)
    ledger_archive(spark, odd_book, store_dir, "2023-01-02")
    archived_count = store.archive().count()
    with stopped_at("archived_ledger/commit_no=1"):
        ledger_archive(spark, odd_book, store_dir, "2024-07-01")
    assert_matches_ledger(store, odd_book)

    assert_matches_sql(
        ledger_archive(spark, odd_book, store_dir), ledger_archive, odd_book
    )
    assert_matches_ledger(store, odd_book)
    assert store.archive().count() > archived_count
    live_tables = open_tables(spark, odd_book).with_ledger(store.live())
    assert collect_rows(deposit_report(spark, live_tables)) == collect_rows(
        deposit_report(spark, odd_book)
    )

    superseded = store.superseded_folders()
    assert superseded and all("commit_no=0" in folder for folder in superseded)
    assert not any(folder.endswith("archived") for folder in superseded)


def test_rerun_commits_only_when_source_has_new_data(spark, tmp_path, store_dir):
    data_dir = write_dataset(
        tmp_path, {"demand_ledger": build_ledger_rows(("A", "VND", "2023-05-01", "1"))}
    )
    store = ArchivedLedger(spark, store_dir)
    for _ in range(2):
        ledger_archive(spark, data_dir, store_dir)
    assert store.next_number() == 1

    append_table_file(
        data_dir, "demand_ledger", build_ledger_rows(("A", "VND", "2023-06-01", "2"))
    )
    assert_matches_sql(
        ledger_archive(spark, data_dir, store_dir), ledger_archive, data_dir
    )
    assert collect_rows(store.live().select("balance")) == [(2,)]


def test_rejects_earlier_cutoff_and_different_source(
    spark, worked_book, odd_book, store_dir
):
    ledger_archive(spark, worked_book, store_dir)
    with pytest.raises(ValueError, match="is closed at 2023-12-31"):
        ledger_archive(spark, worked_book, store_dir, "2023-06-30")
    with pytest.raises(ValueError, match="has changed or gone"):
        ledger_archive(spark, odd_book, store_dir)
