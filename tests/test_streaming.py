"""Tests that streaming results match batch results regardless of row order, batching or restarts."""

from datetime import date, timedelta
from random import Random

import pytest

from depositlens import open_tables
from depositlens.sources.store import StoredTable
from depositlens.streaming import feeds
from depositlens.streaming.alerts import (
    balance_alerts,
    posting_steps,
    stream_balance_drop_alerts,
)
from depositlens.streaming.feeds import StreamOptions
from depositlens.streaming.ledger import (
    current_balances,
    daily_ranges,
    landed_ledger,
    stream_daily_balance_range,
    stream_latest_balance,
    stream_ledger_landing,
)
from depositlens.streaming.totals import (
    demand_lines,
    stream_contracts_by_customer_class,
    stream_demand_by_currency,
)
from tests.support.books import (
    append_table_file,
    generate_edge_case_dataset,
    build_ledger_rows,
    write_dataset,
)
from tests.support.comparing import assert_matches_sql, to_multiset, collect_rows
from tests.support.metrics import measure_job
from tests.support.stopping import stopped_at

FEED_TABLES = ("demand_ledger", "savings_deposits", "term_deposits")
ONE_FILE_PER_BATCH = StreamOptions(max_batch_bytes=1)


@pytest.mark.parametrize(
    ("job", "output"),
    [
        (stream_ledger_landing, "landed_ledger"),
        (stream_latest_balance, "current_balances"),
        (stream_daily_balance_range, "daily_ranges"),
        (stream_demand_by_currency, "demand_lines"),
        (stream_contracts_by_customer_class, "contract_class_totals"),
        (stream_balance_drop_alerts, "balance_alerts"),
    ],
)
def test_out_of_order_batches_match_sql_after_restart(
    spark, tmp_path, store_dir, job, output
):
    dataset = generate_edge_case_dataset(seed=2)
    data_dir = write_dataset(
        tmp_path, {name: dataset[name] for name in dataset.keys() - set(FEED_TABLES)}
    )
    shuffled_tables = {
        name: Random(5).sample(dataset[name], len(dataset[name]))
        for name in FEED_TABLES
    }

    def append_parts(*parts):
        for part in parts:
            for name, rows in shuffled_tables.items():
                append_table_file(data_dir, name, rows[part::4])

    append_parts(0, 1, 2)
    with stopped_at(f"{output}/commit_no=2"):
        job(spark, data_dir, store_dir, pace=ONE_FILE_PER_BATCH)
    append_parts(3)
    assert_matches_sql(
        job(spark, data_dir, store_dir, pace=ONE_FILE_PER_BATCH), job, data_dir
    )


def test_ledger_landing_deduplicates_redelivered_rows(spark, tmp_path, store_dir):
    ledger_rows = generate_edge_case_dataset(seed=3)["demand_ledger"]
    data_dir = write_dataset(tmp_path, {"demand_ledger": ledger_rows})
    first_run_rows = to_multiset(stream_ledger_landing(spark, data_dir, store_dir))
    append_table_file(
        data_dir, "demand_ledger", [(*row[:-1], "2030-01-01") for row in ledger_rows]
    )
    assert (
        to_multiset(stream_ledger_landing(spark, data_dir, store_dir)) == first_run_rows
    )
    assert landed_ledger(spark, store_dir).next_number() == 2


def test_late_rows_update_retract_and_raise_alerts(spark, tmp_path, store_dir):
    def append_and_get_alerts(*postings):
        rows = [
            ("A", "USD", f"2024-{month:02}-01", balance) for month, balance in postings
        ]
        append_table_file(tmp_path, "demand_ledger", build_ledger_rows(*rows))
        alerts_df = stream_balance_drop_alerts(spark, str(tmp_path), store_dir)
        return sorted(
            collect_rows(
                alerts_df.selectExpr("month(txn_ts)", "previous_balance", "balance")
            )
        )

    assert append_and_get_alerts((2, 8000), (9, 4000)) == [(9, 8000, 4000)]
    assert append_and_get_alerts((5, 9000)) == [(9, 9000, 4000)]
    assert append_and_get_alerts((7, 7999)) == []
    assert collect_rows(balance_alerts(spark, store_dir).read().select("is_alert")) == [
        (False,)
    ]
    assert append_and_get_alerts((3, 20_000)) == [(5, 20_000, 9000)]
    assert append_and_get_alerts((5, 15_998)) == [(7, 15_998, 7999)]
    assert append_and_get_alerts((8, 7000)) == [(7, 15_998, 7999)]
    assert append_and_get_alerts((6, 9000)) == []
    assert append_and_get_alerts((12, 0)) == [(12, 4000, 0)]
    assert append_and_get_alerts((1, 16_000)) == [(2, 16_000, 8000), (12, 4000, 0)]


def test_alerts_for_volatile_accounts_match_sql_across_micro_batches(spark, tmp_path):
    random_choice = Random(7).choice
    timestamps = [f"2024-{month:02}-{day}" for month in range(1, 7) for day in (10, 20)]
    balances = [None, -1, 0, 10**8, 2 * 10**8, 5 * 10**8, 10**9]
    for _ in range(6):
        rows = [
            tuple(map(random_choice, (range(25), ["VND", None], timestamps, balances)))
            for _ in range(70)
        ]
        append_table_file(tmp_path, "demand_ledger", build_ledger_rows(*rows))
    data_dir = write_dataset(tmp_path, {})
    alerts_df = stream_balance_drop_alerts(spark, data_dir, pace=ONE_FILE_PER_BATCH)
    assert alerts_df.count() > 50
    assert_matches_sql(alerts_df, stream_balance_drop_alerts, data_dir)


def test_late_row_does_not_rewrite_all_subsequent_history(spark, tmp_path, store_dir):
    for day_times in (
        [f"{day} 08:00" for day in range(10, 30)],
        ["10 09:00", "15 08:00", "30 08:00"],
    ):
        rows = [("A", "VND", f"2024-01-{day_time}", 1) for day_time in day_times]
        append_table_file(tmp_path, "demand_ledger", build_ledger_rows(*rows))
        stream_balance_drop_alerts(spark, str(tmp_path), store_dir)
    rewritten_df = posting_steps(spark, store_dir).added_by(1)
    assert sorted(
        str(txn_ts.date()) for (txn_ts,) in collect_rows(rewritten_df.select("txn_ts"))
    ) == [
        "2024-01-10",
        "2024-01-11",
        "2024-01-30",
        "9999-12-31",
    ]


def test_very_late_row_does_not_scan_full_history(spark, tmp_path, store_dir):
    days = [date(2022, 1, 1) + timedelta(n) for n in range(1000)]
    append_table_file(
        tmp_path,
        "demand_ledger",
        build_ledger_rows(*(("A", "USD", day, 1) for day in days)),
    )
    stream_balance_drop_alerts(spark, str(tmp_path), store_dir)

    append_table_file(
        tmp_path, "demand_ledger", build_ledger_rows(("A", "USD", "1900-01-01", 9000))
    )
    metrics = measure_job(
        spark, lambda: stream_balance_drop_alerts(spark, str(tmp_path), store_dir)
    )
    assert 31 < metrics.read < 150
    assert balance_alerts(spark, store_dir).read().first().txn_ts.date() == days[0]


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (stream_ledger_landing, landed_ledger),
        (stream_daily_balance_range, daily_ranges),
        (stream_balance_drop_alerts, posting_steps),
    ],
)
def test_jobs_compact_month_partitioned_tables(
    spark, tmp_path, store_dir, monkeypatch, job, table
):
    monkeypatch.setattr(feeds, "_COMMITS_PER_SIZE", 1)
    ledger_rows = generate_edge_case_dataset(seed=4)["demand_ledger"]
    data_dir = write_dataset(tmp_path, {"demand_ledger": ledger_rows[::3]})
    for part in (1, 2):
        append_table_file(data_dir, "demand_ledger", ledger_rows[part::3])
    assert_matches_sql(
        job(spark, data_dir, store_dir, pace=ONE_FILE_PER_BATCH), job, data_dir
    )
    assert [commit[:2] for commit in table(spark, store_dir).live_commits()] == [
        (2, 2),
        (1, 0),
    ]


def test_tiered_compaction_keeps_live_commit_count_logarithmic(
    spark, store_dir, monkeypatch
):
    monkeypatch.setattr(feeds, "_COMMITS_PER_SIZE", 1)
    table = StoredTable(spark, store_dir, {"id": "bigint"})
    for batch_id in range(11):
        feeds.add_batch(
            table, spark.range(batch_id, batch_id + 1, numPartitions=1), batch_id
        )
        assert len(table.live_commits()) == (batch_id + 1).bit_count()
    assert to_multiset(table.read()) == to_multiset(spark.range(11))
    assert len(table.superseded_folders()) == 8


def test_demand_section_is_published_after_every_batch(spark, tmp_path, store_dir):
    def append_and_get_amounts(txn_ts, balance):
        append_table_file(
            tmp_path, "demand_ledger", build_ledger_rows(("A", "VND", txn_ts, balance))
        )
        stream_demand_by_currency(spark, str(tmp_path), store_dir)
        first_line_df = demand_lines(spark, store_dir).read().where("line_no = 1")
        return collect_rows(first_line_df.select("opening_amount", "closing_amount"))

    assert append_and_get_amounts("2024-03-01", "70") == [(0, 70)]
    assert append_and_get_amounts("2023-03-01", "20") == [(20, 70)]
    assert append_and_get_amounts("2024-04-01", None) == [(20, 0)]


def test_stream_reads_partitioned_source(spark, odd_book, tmp_path):
    ledger_df = open_tables(spark, odd_book).ledger.selectExpr(
        "*", "year(loaded_ts) AS load_year"
    )
    ledger_df.write.partitionBy("load_year").parquet(
        f"{tmp_path}/demand_ledger.parquet"
    )
    assert_matches_sql(
        stream_ledger_landing(spark, str(tmp_path)), stream_ledger_landing, odd_book
    )


def test_empty_source_returns_zero_amounts(spark, tmp_path):
    (tmp_path / "demand_ledger.parquet").mkdir()
    lines_df = stream_demand_by_currency(spark, str(tmp_path))
    assert to_multiset(lines_df) == to_multiset(
        [(1, 0, None, 0, None), (2, 0, None, 0, None)]
    )


def test_resume_with_different_parameters_raises(spark, worked_book, store_dir):
    stream_contracts_by_customer_class(spark, worked_book, store_dir)
    with pytest.raises(ValueError, match="other as_of"):
        stream_contracts_by_customer_class(
            spark, worked_book, store_dir, as_of="2024-01-01"
        )


def test_resume_without_checkpoint_raises(spark, worked_book, store_dir):
    balances_df = stream_latest_balance(spark, worked_book)
    current_balances(spark, store_dir).replace(balances_df)
    with pytest.raises(RuntimeError, match="cannot resume"):
        stream_latest_balance(spark, worked_book, store_dir)


def test_long_running_stream_compacts_output_table(
    spark, tmp_path, store_dir, monkeypatch
):
    monkeypatch.setattr(feeds, "_COMMITS_PER_SIZE", 2)
    for day in (3, 1, 4, 2):
        append_table_file(
            tmp_path,
            "demand_ledger",
            build_ledger_rows(("A", "VND", f"2024-01-0{day}", day)),
        )
    balances_df = stream_latest_balance(
        spark, str(tmp_path), store_dir, ONE_FILE_PER_BATCH
    )
    assert collect_rows(balances_df.select("balance")) == [(4,)]
    assert len(current_balances(spark, store_dir).live_commits()) == 2
