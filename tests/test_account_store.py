"""Tests for account-bucketed tables: shuffle-free joins, append-only loads and crash recovery."""

from datetime import datetime
from pathlib import Path

import pytest

from depositlens import catalog_tables, open_tables
from depositlens.plans.storage.accounts import (
    AccountStore,
    account_activity_store,
    summarize_holder_activity,
)
from depositlens.sources.catalog_tables import (
    register_tables,
    get_or_create_store_database,
)
from tests.support.books import append_table_file, write_dataset
from tests.support.comparing import assert_matches_sql, to_multiset, collect_rows
from tests.support.metrics import get_executed_plan, measure_job
from tests.support.stopping import stopped_at

CUSTOMERS = [
    (*ids, "CN", None, None) for ids in [("C", "A"), ("C", "A"), ("D", "A"), ("D", "B")]
]
LEDGER = [
    (1, "A", "VND", "2024-03-01 08:00", 5, "2024-06-30 23:59:59.999999"),
    (1, "A", "VND", "2024-03-01 08:00", 5, "2024-07-01"),
    (2, "A", "USD", "2024-03-01 23:00", 6, "2024-08-01"),
    (3, "A", "USD", None, 7, "2024-01-01"),
]


def snapshot_data_files(store_dir):
    files = Path(store_dir, "ledger_by_account").rglob("*.parquet")
    return {(file, file.stat().st_mtime_ns) for file in files}


def test_incremental_loads_join_without_shuffle(spark, odd_book, store_dir):
    tables = open_tables(spark, odd_book)
    store = AccountStore(spark, store_dir, buckets=4)
    store.customers.replace(tables.customers)
    store.load_ledger(tables.ledger, "2023-12-31")
    initial_files = snapshot_data_files(store_dir)
    store.load_ledger(tables.ledger)
    assert (
        set() < initial_files < snapshot_data_files(store_dir)
        and len(store.ledger.labels()) == 2
    )
    assert to_multiset(store.ledger.read()) == to_multiset(tables.ledger)
    assert to_multiset(store.customers.read()) == to_multiset(tables.customers)

    activity = store.holder_activity()
    catalog_ledger = spark.table(store.ledger.name).hint("merge")
    for result in (
        activity,
        catalog_ledger.join(spark.table(store.customers.name), "account_id"),
    ):
        assert "SortMergeJoin" in get_executed_plan(
            result
        ) and "Exchange" not in get_executed_plan(result)
    assert to_multiset(activity) == to_multiset(
        summarize_holder_activity(tables.customers, tables.ledger)
    )
    assert_matches_sql(activity, account_activity_store, odd_book)


def test_load_handles_interruption_rerun_and_new_data(spark, tmp_path, store_dir):
    def run_job(**options):
        return sorted(
            collect_rows(account_activity_store(spark, data_dir, store_dir, **options))
        )

    data_dir = write_dataset(
        tmp_path, {"demand_ledger": LEDGER, "customers": CUSTOMERS}
    )
    with stopped_at("ledger_by_account/commit_no=1"):
        run_job()
    assert AccountStore(spark, store_dir, buckets=8).ledger.read().count() == 2

    timestamps = datetime(2024, 3, 1, 8), datetime(2024, 3, 1, 23)
    expected = [(customer_id, "A", 4, 3, 1, *timestamps) for customer_id in "CD"] + [
        ("D", "B", 0, 0, 0, None, None)
    ]
    assert run_job() == expected == run_job(second_load="2024-02-01")

    append_table_file(
        data_dir, "demand_ledger", [(4, "B", "VND", None, 1, "2024-09-01")]
    )
    assert run_job() == [*expected[:2], ("D", "B", 1, 1, 0, None, None)]
    append_table_file(
        data_dir, "demand_ledger", [(5, "B", "VND", None, 1, "2024-01-01")]
    )
    with pytest.raises(ValueError, match="has gained rows older"):
        run_job()
    with pytest.raises(ValueError, match="other buckets"):
        run_job(buckets=5)


def test_catalog_input_creates_persistent_tables_that_can_be_reregistered(
    spark, odd_book, store_dir
):
    database = get_or_create_store_database(spark, store_dir)
    table_names = register_tables(
        spark, odd_book, database, ["demand_ledger", "customers"]
    )
    account_activity_store(
        spark, catalog_tables(spark, table_names), store_dir, database
    )
    assert not spark.catalog.getTable(f"{database}.ledger_by_account").isTemporary

    reopened = AccountStore(spark, store_dir, buckets=8, database=f"{database}_again")
    assert_matches_sql(reopened.holder_activity(), account_activity_store, odd_book)


def test_shuffles_only_hot_keys_even_when_skew_appears_in_later_load(
    spark, tmp_path, store_dir
):
    uniform_rows = [
        (n, n % 900, "VND", "2024-01-05", 1, "2024-01-06") for n in range(9000)
    ]
    skewed_rows = [
        (n % 901, 0, "VND", f"2024-08-0{n % 9 + 1}", 1, "2024-09-01")
        for n in range(1000)
    ]
    customers = [(n, n % 1000, "CN", None, None) for n in range(2000)]
    data_dir = write_dataset(
        tmp_path, {"demand_ledger": uniform_rows + skewed_rows, "customers": customers}
    )
    tables = open_tables(spark, data_dir)
    store = AccountStore(spark, store_dir, buckets=4, min_busy_rows=50)
    store.customers.replace(tables.customers)
    for cutoff in ("2024-07-01", None):
        store.load_ledger(tables.ledger, cutoff)

    assert store.ledger.busy_keys() == {"0"}
    assert 1010 <= measure_job(spark, store.holder_activity).shuffled < 2100
    assert "Bucketed: false" in get_executed_plan(store.ledger.split({"0"})[1])
    assert_matches_sql(store.holder_activity(), account_activity_store, data_dir)
