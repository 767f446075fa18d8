"""Tests that bursts and overdraft alerts use event time, regardless of arrival order."""

from datetime import datetime, timedelta
from random import Random

import pytest

from depositlens.streaming.bursts import stream_transaction_bursts, transaction_bursts
from depositlens.streaming.feeds import StreamOptions
from depositlens.streaming.overdrafts import OverdraftMonitor, stream_overdraft_alerts
from tests.support.books import append_table_file, build_ledger_rows, write_dataset
from tests.support.comparing import assert_matches_sql, to_multiset, collect_rows
from tests.support.metrics import measure_job
from tests.support.stopping import stopped_at

ONE_FILE_PER_BATCH = StreamOptions(max_batch_bytes=1)
# The test time zone has a DST transition a week after this date.
START = datetime(2024, 4, 1)


def timestamp_at(days=0, **kwargs):
    return START + timedelta(days, **kwargs)


def test_late_rows_extend_and_merge_bursts_across_month_boundary(
    spark, tmp_path, store_dir
):
    def ingest_and_get_bursts(*minutes):
        rows = [(7, "A", None, timestamp_at(minutes=n), None, START) for n in minutes]
        append_table_file(tmp_path, "demand_ledger", rows)
        bursts = collect_rows(
            stream_transaction_bursts(spark, str(tmp_path), store_dir)
        )
        minute = timedelta(minutes=1)
        return sorted(
            ((start - START) / minute, (end - START) / minute, n)
            for _, start, end, n in bursts
        )

    assert ingest_and_get_bursts(-70, -40, 20, 20, 50.5) == [
        (-70, -40, 2),
        (20, 20, 1),
        (50.5, 50.5, 1),
    ]
    assert ingest_and_get_bursts(-10, -40) == [(-70, 20, 4), (50.5, 50.5, 1)]
    assert ingest_and_get_bursts(-100, 30, 0) == [(-100, 50.5, 8)]
    assert ingest_and_get_bursts(0, 30) == [(-100, 50.5, 8)]
    assert transaction_bursts(spark, store_dir).added_by(3).isEmpty()


def test_alert_fires_exactly_once_without_new_rows_for_account(
    spark, tmp_path, store_dir
):
    monitor = OverdraftMonitor(spark, store_dir)

    def ingest_and_get_notices(*rows, fail_at=None):
        append_table_file(
            tmp_path,
            "demand_ledger",
            build_ledger_rows(*((account, None, *rest) for account, *rest in rows)),
        )
        if fail_at:
            with stopped_at(fail_at):
                stream_overdraft_alerts(spark, str(tmp_path), store_dir)
        stream_overdraft_alerts(spark, str(tmp_path), store_dir)
        notices_df = monitor.notices.read().where(
            f"batch_no = {monitor.timers.last_commit().number}"
        )
        return sorted(
            collect_rows(
                notices_df.select("notice", "alert_ts", "alert_balance", "cleared_ts")
            )
        )

    just_before_alert = timestamp_at(30, microseconds=-1)
    assert (
        ingest_and_get_notices(
            ("A", timestamp_at(), -5),
            ("A", timestamp_at(9), -8),
            ("B", just_before_alert, 1),
        )
        == []
    )
    assert ingest_and_get_notices(
        ("B", timestamp_at(30), 1), fail_at="overdraft_timers/commit_no=1"
    ) == [("raised", timestamp_at(30), -8, None)]
    assert ingest_and_get_notices(
        ("A", timestamp_at(30), -9), ("A", timestamp_at(45), 0)
    ) == [("corrected", timestamp_at(30), -9, timestamp_at(45))]
    assert ingest_and_get_notices(("A", timestamp_at(), 0)) == [
        ("raised", timestamp_at(39), -9, timestamp_at(45)),
        ("withdrawn", timestamp_at(30), -9, timestamp_at(45)),
    ]
    assert ingest_and_get_notices(("A", timestamp_at(39), 0)) == [
        ("withdrawn", timestamp_at(39), -9, timestamp_at(45))
    ]
    assert monitor.alerts().isEmpty() and monitor.notices.read().count() == 5


@pytest.mark.parametrize(
    ("job", "step", "stops"),
    [
        (stream_transaction_bursts, timedelta(minutes=10), ["transaction_bursts"]),
        (
            stream_overdraft_alerts,
            timedelta(3),
            ["overdraft_summaries", "overdraft_notices"],
        ),
    ],
    ids=["bursts", "overdrafts"],
)
def test_out_of_order_stream_with_restarts_matches_batch_result(
    spark, tmp_path, store_dir, job, step, stops
):
    choice = Random(13).choice
    timestamps = [START + n * step for n in range(-40, 40)]
    column_values = (
        range(3),
        range(8),
        ["VND", None],
        timestamps,
        [-3, -2, -1, -1, -1, -1, 0, None],
        [START],
    )
    for _ in range(3):
        append_table_file(
            tmp_path,
            "demand_ledger",
            [tuple(map(choice, column_values)) for _ in range(120)],
        )
    data_dir = write_dataset(tmp_path, {})
    for commit_no, table in enumerate(stops, 1):
        with stopped_at(f"{table}/commit_no={commit_no}"):
            job(spark, data_dir, store_dir, pace=ONE_FILE_PER_BATCH)
    result_df = job(spark, data_dir, store_dir, pace=ONE_FILE_PER_BATCH)
    assert result_df.count() > 20
    assert_matches_sql(result_df, job, data_dir)

    if job is stream_overdraft_alerts:
        current_alerts = {}
        notices_df = OverdraftMonitor(spark, store_dir).notices.read()
        for *alert, notice, _ in collect_rows(notices_df.sort("batch_no")):
            assert (current_alerts.pop(tuple(alert[:3]), None) is None) == (
                notice == "raised"
            )
            if notice != "withdrawn":
                current_alerts[tuple(alert[:3])] = tuple(alert)
        assert to_multiset(result_df) == to_multiset(list(current_alerts.values()))


@pytest.mark.parametrize("job", [stream_transaction_bursts, stream_overdraft_alerts])
def test_late_row_avoids_full_state_scan(spark, tmp_path, store_dir, job):
    history = [("A", "VND", timestamp_at(hours=-n), -1) for n in range(20_000)]
    append_table_file(tmp_path, "demand_ledger", build_ledger_rows(*history))
    job(spark, str(tmp_path), store_dir)
    append_table_file(
        tmp_path,
        "demand_ledger",
        build_ledger_rows(("A", "VND", timestamp_at(-200, minutes=30), 5)),
    )
    assert (
        measure_job(spark, lambda: job(spark, str(tmp_path), store_dir).limit(0)).read
        < 5000
    )


def test_backlog_with_edge_case_rows_needs_few_scans(spark, tmp_path, store_dir):
    hot_key_rows = [("A", "VND", timestamp_at(minutes=n), 1) for n in range(5000)]
    overdraft_rows = [
        ("B", None, timestamp_at(day), n)
        for day, n in [(-42, -1), (-41, 0), (-40, -2), (-10, -3)]
    ]
    edge_case_rows = [
        ("B", None, timestamp_at(-41), -9),
        ("B", None, timestamp_at(-20), None),
        ("B", None, None, 1),
    ]
    edge_case_rows += [
        (None, None, timestamp_at(90), -1),
        ("C", None, timestamp_at(-20), -1),
    ]
    append_table_file(
        tmp_path,
        "demand_ledger",
        build_ledger_rows(
            *hot_key_rows, *overdraft_rows, *overdraft_rows, *edge_case_rows
        ),
    )
    metrics = measure_job(
        spark, lambda: stream_overdraft_alerts(spark, str(tmp_path), store_dir)
    )
    assert collect_rows(OverdraftMonitor(spark, store_dir).alerts()) == [
        ("B", None, timestamp_at(-40), timestamp_at(-10), -3, None)
    ]
    assert len(hot_key_rows) < metrics.read < 5 * len(hot_key_rows)
