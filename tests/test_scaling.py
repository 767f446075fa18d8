"""Test that the physical plans scale to large and skewed data."""

import re
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from depositlens.catalog import discover_jobs
from depositlens.operators.joins import join_many, join_aggregates_or_zero
from depositlens.operators.windows import MAX_SLICES, SlicedWindow
from depositlens.plans.ledger.transactions import transactions_by_recency
from tests.support.books import build_ledger_rows, add_row_numbers, write_dataset
from tests.support.comparing import assert_matches_sql, to_multiset
from tests.support.metrics import get_executed_plan, get_max_task_share, measure_job

JOBS = discover_jobs()

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
NO_COALESCE_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "16",
}


@pytest.fixture(autouse=True)
def unabridged_plans(configure):
    configure({"spark.sql.maxMetadataStringLength": "2000"})


@pytest.mark.parametrize(
    "name",
    [
        "deposit_report",
        "deposit_report_as_written",
        "cross_section_ratio",
        "section_reconciliation",
        "monthly_type_trend",
        "late_posting_restatement",
        "top_movers",
        "balance_at_contract_start",
        "approx_balance_quantiles",
        "report_tie_break_range",
    ],
)
def test_ledger_is_scanned_once_and_all_joins_are_equi_joins(
    spark, sample_book, configure, name
):
    configure(NO_BROADCAST_CONF)
    plan = get_executed_plan(JOBS[name](spark, sample_book))
    assert len(re.findall(r"FileScan .*demand_ledger", plan)) == 1
    assert not re.search("Cartesian|NestedLoop|Python|Pandas", plan)


def test_report_uses_predicate_pushdown_and_column_pruning(spark, sample_book):
    plan = get_executed_plan(JOBS["deposit_report"](spark, sample_book))
    scans = [line for line in plan.splitlines() if "FileScan" in line]
    (ledger_scan,), (savings_scan,), (term_scan,), (customers_scan,) = (
        [scan for scan in scans if f"{name}.parquet" in scan]
        for name in ("demand_ledger", "savings_deposits", "term_deposits", "customers")
    )
    assert "LessThanOrEqual(txn_ts,2024-06-30T23:59:59.999999)" in ledger_scan
    assert "txn_id" not in ledger_scan and "loaded_ts" not in ledger_scan
    assert all(
        "GreaterThan(maturity_date,2023-12-31)" in scan
        for scan in (savings_scan, term_scan)
    )
    assert "customer_name" not in customers_scan
    assert "partial_max" in plan


@pytest.mark.parametrize("name", ["top_depositors", "top_movers"])
def test_top_n_limit_is_applied_before_shuffle(spark, sample_book, name):
    assert re.search(
        r"WindowGroupLimit .*Partial", get_executed_plan(JOBS[name](spark, sample_book))
    )


def test_lookup_join_splits_skewed_partition(spark, configure):
    configure(
        {
            **NO_BROADCAST_CONF,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )
    df = spark.range(20_000, numPartitions=8).selectExpr(
        "if(id % 4 = 0, id, 0) AS key", "id"
    )
    assert "skew=true" in get_executed_plan(
        join_aggregates_or_zero(df, df, ["key"], {"total": F.sum("id")})
    )


def test_salted_join_distributes_hot_key_across_tasks(spark, configure):
    configure(NO_BROADCAST_CONF | NO_COALESCE_CONF)
    df = spark.range(2000).selectExpr("id div 1999 AS key", "id")
    joined_df = join_many(df.where("id < 50").select("key"), df, ["key"])
    assert get_max_task_share(joined_df, "id") < 0.3


@pytest.mark.parametrize("keys", [["key"], []])
def test_sliced_window_distributes_hot_key_across_tasks(spark, configure, keys):
    configure(NO_COALESCE_CONF)
    df = spark.range(20_000).selectExpr("id div 19990 AS key", "id")
    assert (
        get_max_task_share(SlicedWindow(df, keys, ["id"]).row_number(df, "no"), "no")
        < 0.2
    )


@pytest.mark.parametrize("keys", [["key"], []])
def test_sliced_window_can_be_planned_with_max_slices(spark, configure, keys):
    df = spark.range(5000, numPartitions=1).selectExpr("id div 5000 AS key", "id")
    configure({"spark.sql.shuffle.partitions": str(MAX_SLICES)})
    window = SlicedWindow(df, keys, ["id"])
    configure({"spark.sql.shuffle.partitions": "8"})
    assert to_multiset(window.row_number(df, "no").selectExpr("no - id")) == {
        (1,): 5000
    }


def test_duplicate_rows_are_distributed_across_tasks(spark, configure, tmp_path):
    configure(NO_COALESCE_CONF)
    duplicate_rows = build_ledger_rows(("A", "VND", "2024-01-01", "1")) * 10_000
    ranked_df = transactions_by_recency(
        spark, write_dataset(tmp_path, {"demand_ledger": duplicate_rows})
    )
    assert get_max_task_share(ranked_df, "recency") < 0.2
    assert sorted(ranked_df.toArrow()["recency"].to_pylist()) == list(range(1, 10_001))


@pytest.mark.parametrize(
    ("name", "listing"),
    [
        ("transactions_by_recency", "ledger_in_vnd"),
        ("monetary_unit_sample", "contract_register"),
    ],
)
def test_sliced_windows_scan_input_at_most_twice_plus_sample(
    spark, large_book, name, listing
):
    row_count = JOBS[listing](spark, large_book).count()
    assert (
        measure_job(spark, lambda: JOBS[name](spark, large_book)).read
        < 2 * row_count + 10_000
    )


@pytest.mark.parametrize("hot", ["account", "owner"])
def test_contract_to_daily_balance_join_avoids_row_explosion(
    spark, tmp_path, configure, hot
):
    configure(NO_BROADCAST_CONF)
    days = [date(2023, 1, 1) + timedelta(n) for n in range(730)]
    holders = [(n, "hot") if hot == "account" else ("hot", n) for n in range(2000)]
    transactions = [(holders[n][1], "VND", day, n) for n, day in enumerate(days)]
    contracts = [
        (holders[n % 2000][0], "VND", 300, days[n * 7 % 730], None) for n in range(4000)
    ]
    dataset = {
        "customers": [(*holder, None, None, None) for holder in holders],
        "demand_ledger": build_ledger_rows(*transactions),
        "term_deposits": add_row_numbers(*contracts),
    }
    job = JOBS["balance_at_contract_start"]
    data_dir = write_dataset(tmp_path, dataset)
    assert measure_job(spark, lambda: job(spark, data_dir)).shuffled < 10 * sum(
        map(len, dataset.values())
    )
    assert_matches_sql(job(spark, data_dir), job, data_dir)


def test_hot_account_is_aggregated_by_day_before_shuffle(spark, tmp_path, configure):
    configure(NO_BROADCAST_CONF)
    transactions = [("hot", "VND", date(2024, 1, 1 + n % 10), n) for n in range(20_000)]
    dataset = {
        "customers": [("owner", "hot", None, None, None)],
        "demand_ledger": build_ledger_rows(*transactions),
        "term_deposits": add_row_numbers(("owner", "VND", 300, date(2024, 1, 6), None)),
    }
    job = JOBS["balance_at_contract_start"]
    data_dir = write_dataset(tmp_path, dataset)
    assert (
        measure_job(spark, lambda: job(spark, data_dir)).shuffled
        < len(transactions) / 100
    )
    assert_matches_sql(job(spark, data_dir), job, data_dir)
