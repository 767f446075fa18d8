"""Test that reconciliation compares full tables but shuffles only rows in mismatched buckets."""

from collections import Counter
from random import Random

import pytest
from pyspark.sql.functions import col

from depositlens.operators.differences import multiset_diff
from depositlens.plans.storage.loading import load_bank_tables
from depositlens.plans.storage.reconciliation import (
    ledger_differences,
    reconcile_ledger_copy,
)
from tests.support.books import write_dataset
from tests.support.comparing import to_multiset
from tests.support.metrics import measure_job


def test_reports_missing_and_extra_rows(spark, tmp_path, store_dir):
    def write_ledger(name, *rows):
        ledger = [(1, *row, None, None, "2024-01-01") for row in rows]
        return write_dataset(tmp_path / name, {"demand_ledger": ledger})

    common_rows = [("A", "VND"), ("A", "VND"), (None, None)]
    source_dir = write_ledger(
        "source",
        *common_rows,
        ("lost", "VND"),
        ("twice", "VND"),
        ("x", None),
        ("B", None),
    )
    copy_dir = write_ledger(
        "copy", ("B", ""), (None, "x"), *[("twice", "VND")] * 3, *common_rows[::-1]
    )
    diff_df = reconcile_ledger_copy(spark, source_dir, copy_dir, store_dir)
    assert to_multiset(
        diff_df.drop("txn_id", "txn_ts", "balance", "loaded_ts")
    ) == to_multiset(
        [
            ("lost", "VND", 1, 0, "missing"),
            ("twice", "VND", 1, 3, "extra"),
            ("x", None, 1, 0, "missing"),
            (None, "x", 0, 1, "extra"),
            ("B", None, 1, 0, "missing"),
            ("B", "", 0, 1, "extra"),
        ]
    )
    assert to_multiset(ledger_differences(spark, store_dir).read()) == to_multiset(
        diff_df
    )


def test_copy_with_different_storage_layout_has_no_differences(
    spark, odd_book, store_dir
):
    load_bank_tables(spark, odd_book, store_dir)
    assert reconcile_ledger_copy(spark, odd_book, store_dir=store_dir).isEmpty()


@pytest.mark.parametrize(("faults", "locality"), [(1, None), (3, "a"), (400, "a")])
def test_multiset_diff_matches_reference_counts_at_any_tree_depth(
    spark, faults, locality
):
    rng = Random(faults)
    left_rows = [(rng.choice([None, 1, 2]), rng.randrange(900)) for _ in range(6000)]
    right_rows = left_rows[faults:] + [
        (None, rng.randrange(999)) for _ in range(faults)
    ]
    left_counts = Counter(left_rows)
    right_counts = Counter(right_rows)
    expected = [
        (*row, left_counts[row], right_counts[row])
        for row in left_counts | right_counts
        if left_counts[row] != right_counts[row]
    ]
    input_dfs = (
        spark.createDataFrame(rows, "a int, b int") for rows in (left_rows, right_rows)
    )
    diff_df = multiset_diff(*input_dfs, locality and col(locality), level_bits=5)
    assert to_multiset(diff_df) == to_multiset(expected)


def test_matching_buckets_are_not_shuffled(spark):
    left_df = spark.range(0, 400_000, numPartitions=2)
    right_df = left_df.where("id % 40000 != 7")
    assert (
        measure_job(
            spark, lambda: multiset_diff(left_df, right_df, level_bits=10)
        ).shuffled
        < 12_000
    )
    assert multiset_diff(left_df, right_df, level_bits=10).count() == 10
