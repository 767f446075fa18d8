"""Tests for outflows, lots and transfers against reference implementations, including key skew."""

from collections import defaultdict, deque
from datetime import datetime, timedelta
from itertools import pairwise
from random import Random

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from depositlens.operators import pairing
from depositlens.operators.frames import with_rolling_sums
from depositlens.operators.pairing import match_in_band, assign_offers
from depositlens.plans.ledger.flows import (
    balance_age_lots,
    internal_transfer_matching,
    money_holding_periods,
    money_survival_curve,
    worst_rolling_outflow,
)
from tests.support.books import build_ledger_rows, write_dataset
from tests.support.comparing import to_multiset, collect_rows, run_sql
from tests.support.metrics import get_max_task_share, measure_job

# The test time zone has a DST transition a week after this date.
START = datetime(2024, 4, 1)


def at(days=0, **kwargs):
    return START + timedelta(days, **kwargs)


def write_ledger_dataset(tmp_path, *rows):
    return write_dataset(tmp_path, {"demand_ledger": build_ledger_rows(*rows)})


def load_posting_histories(data_dir, where="true"):
    """Return the time-ordered (timestamp, balance) postings for each account and currency."""
    sql = f"""SELECT account_id, currency, txn_ts, max(balance) FROM demand_ledger
        WHERE txn_ts IS NOT NULL AND {where} GROUP BY ALL ORDER BY txn_ts"""
    histories = defaultdict(list)
    for account, currency, *posting in collect_rows(run_sql(sql, data_dir)):
        histories[account, currency].append(posting)
    return histories


def reference_greedy_matches(seekers, offers, band):
    """Match each (time, party) seeker, in sorted order, to the first eligible unmatched offer."""
    unmatched_offers = sorted(offers)
    for time, party in sorted(seekers):
        candidates = (
            o for o in unmatched_offers if o[1] != party and time <= o[0] <= time + band
        )
        if offer := next(candidates, None):
            unmatched_offers.remove(offer)
        yield (time, party), offer or (None, None)


@pytest.fixture(scope="module")
def busy_book(tmp_path_factory):
    """A ledger skewed to one account, with hourly timestamps so rows hit window boundaries."""
    choice = Random(11).choice
    timestamps = [at(hours=n) for n in range(2000)]
    rows = [
        (choice("HHHHHHHabc"), "VND", choice(timestamps), choice(range(-2, 10)))
        for _ in range(2500)
    ]
    return write_ledger_dataset(tmp_path_factory.mktemp("busy"), *rows)


def test_rolling_outflow_matches_expected_values(spark, tmp_path):
    data_dir = write_ledger_dataset(
        tmp_path,
        *(
            ("edge", "VND", time, n)
            for time, n in [(at(-90), 100), (at(), 70), (at(30), 30)]
        ),
        *(
            ("inside", None, time, n)
            for time, n in [(at(-1), 100), (at(), 70), (at(5), 500)]
        ),
        ("inside", None, at(30, microseconds=-1), 460),
        *(("tie", "USD", at(40 * n), 9 - n) for n in range(3)),
        *[
            ("rises", "VND", at(), -5),
            ("rises", "VND", at(1), 8),
            ("rises", "VND", at(1), -9),
        ],
        *[
            ("unknown", "VND", at(), None),
            (None, "VND", at(), 1),
            ("undated", "VND", None, 1),
        ],
    )
    assert sorted(collect_rows(worst_rolling_outflow(spark, data_dir))) == [
        ("edge", "VND", 40, at(30), 1),
        ("inside", None, 70, at(30, microseconds=-1), 2),
        ("rises", "VND", 0, None, 0),
        ("tie", "USD", 1, at(40), 1),
    ]


@pytest.mark.parametrize("days", [1, 30])
def test_rolling_outflow_on_skewed_data_matches_brute_force(spark, busy_book, days):
    expected = []
    for key, history in load_posting_histories(busy_book).items():
        outflows = [
            (time, old - new)
            for (_, old), (time, new) in pairwise(history)
            if new < old
        ]
        windows = [
            (
                end,
                [
                    amount
                    for time, amount in outflows
                    if end - timedelta(days) < time <= end
                ],
            )
            for end, _ in outflows
        ]
        end, amounts = max(windows, key=lambda window: sum(window[1]))
        expected.append((*key, sum(amounts), end, len(amounts)))
    assert to_multiset(worst_rolling_outflow(spark, busy_book, days)) == to_multiset(
        expected
    )


def test_rolling_sums_bound_task_skew_and_shuffle_size(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    df = spark.range(60_000).selectExpr(
        "id",
        "'hot' AS key",
        "TIMESTAMP_NTZ '2024-01-01' + id * INTERVAL 1 MINUTE AS time",
    )

    def compute_rolling_sums():
        return with_rolling_sums(
            df, ["key"], "time", timedelta(minutes=30_000), {"n": lit(1)}
        )

    result_df = compute_rolling_sums()
    assert result_df.where("n != least(id + 1, 30000)").isEmpty()
    assert get_max_task_share(result_df, "n") < 0.35
    assert measure_job(spark, compute_rolling_sums).shuffled < 2.1 * 60_000


def test_lots_match_expected_values(spark, tmp_path):
    balances = {
        "A": [100, 150, 30, 90],
        "B": [50, None, 20],
        "C": [50, -10],
        None: [-5, 7],
    }
    rows = [
        (account, None, at(n), x)
        for account, history in balances.items()
        for n, x in enumerate(history)
    ]
    data_dir = write_ledger_dataset(
        tmp_path, *rows, ("A", None, at(3), 1), ("A", None, "2024-07-01", 0)
    )
    assert to_multiset(
        balance_age_lots(spark, data_dir).drop("currency")
    ) == to_multiset(
        [
            ("A", at(1), 89, 50, 30),
            ("A", at(3), 87, 60, 60),
            ("B", at(2), 88, 20, 20),
            (None, at(1), 89, 7, 7),
        ]
    )


@pytest.mark.parametrize("book", ["busy_book", "sample_book"])
def test_lots_match_fifo_reference_and_sum_to_balance(spark, request, book):
    data_dir = request.getfixturevalue(book)
    expected = []
    for key, history in load_posting_histories(
        data_dir, "txn_ts < '2024-07-01'"
    ).items():
        lots, current_balance = deque(), 0
        for time, balance in history:
            delta = max(balance or 0, 0) - current_balance
            current_balance = max(balance or 0, 0)
            if delta > 0:
                lots.append([time, delta, delta])
            while delta < 0:
                lots[0][2], delta = max(lots[0][2] + delta, 0), min(
                    lots[0][2] + delta, 0
                )
                if not lots[0][2]:
                    lots.popleft()
        assert sum(remaining for *_, remaining in lots) == current_balance
        expected += [(*key, *lot) for lot in lots]
    assert to_multiset(
        balance_age_lots(spark, data_dir).drop("age_days")
    ) == to_multiset(expected)


def test_holding_periods_match_expected_values(spark, tmp_path):
    balances = {"A": [100, 150, 30, 90], "B": [50, None, 20, 20], None: [-5, 7, 4, -1]}
    rows = [
        (account, None, at(n), x)
        for account, history in balances.items()
        for n, x in enumerate(history)
    ]
    data_dir = write_ledger_dataset(
        tmp_path, *rows, *rows, ("A", None, "2024-07-01", 0), ("A", None, None, 0)
    )
    assert to_multiset(
        money_holding_periods(spark, data_dir).drop("currency")
    ) == to_multiset(
        [
            ("A", at(0), at(2), 2, 100),
            ("A", at(1), at(2), 1, 20),
            ("A", at(1), None, 89, 30),
            ("A", at(3), None, 87, 60),
            ("B", at(0), at(1), 1, 50),
            ("B", at(2), None, 88, 20),
            (None, at(1), at(2), 1, 3),
            (None, at(1), at(3), 2, 4),
        ]
    )


def reference_fifo_allocations(history):
    """Yield FIFO allocations as (inflow time, outflow time or None if unspent, amount)."""
    lots, current_balance = deque(), 0
    for time, balance in history:
        delta = max(balance or 0, 0) - current_balance
        current_balance = max(balance or 0, 0)
        if delta > 0:
            lots.append((time, delta))
        while delta < 0:
            received_ts, remaining = lots.popleft()
            yield received_ts, time, min(remaining, -delta)
            if (delta := delta + remaining) > 0:
                lots.appendleft((received_ts, delta))
    yield from ((received_ts, None, remaining) for received_ts, remaining in lots)


@pytest.fixture(scope="module")
def lumpy_book(tmp_path_factory):
    """One large inflow spent by many small outflows, then many small inflows spent at once."""
    balances = [*range(600, 0, -1), *range(600), 3]
    rows = (("H", "VND", at(hours=n), balance) for n, balance in enumerate(balances))
    return write_ledger_dataset(tmp_path_factory.mktemp("lumpy"), *rows)


@pytest.mark.parametrize("book", ["busy_book", "lumpy_book", "sample_book"])
def test_holding_periods_match_fifo_reference(spark, request, book):
    data_dir = request.getfixturevalue(book)
    histories = load_posting_histories(data_dir, "txn_ts < '2024-07-01'").items()
    expected = [
        (*key, *allocation)
        for key, history in histories
        for allocation in reference_fifo_allocations(history)
    ]
    assert to_multiset(
        money_holding_periods(spark, data_dir).drop("days_held")
    ) == to_multiset(expected)


def test_lot_matching_for_one_account_is_spread_across_tasks(
    spark, configure, lumpy_book
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    assert (
        get_max_task_share(money_holding_periods(spark, lumpy_book), "amount") < 1 / 3
    )


def test_survival_curve_right_censors_unspent_balances(spark, tmp_path):
    data_dir = write_ledger_dataset(
        tmp_path,
        *[("A", "VND", at(0), 100), ("A", "VND", at(2), 60), ("A", "VND", at(10), 45)],
        *[
            ("B", "VND", at(85), 100),
            ("B", None, at(0), 5),
            ("B", None, at(0, hours=1), 0),
        ],
    )
    curve_df = money_survival_curve(spark, data_dir).orderBy("currency", "days_held")
    assert collect_rows(curve_df) == [
        (None, 0, 5, 5, 0),
        ("VND", 2, 200, 40, pytest.approx(80)),
        ("VND", 5, 160, 0, pytest.approx(80)),
        ("VND", 10, 60, 15, pytest.approx(60)),
        ("VND", 90, 45, 0, pytest.approx(60)),
    ]


def test_transfers_match_expected_values(spark, tmp_path):
    data_dir = write_ledger_dataset(
        tmp_path,
        *[("A", "VND", at(), -10), ("B", "VND", at(), -10), ("C", "VND", at(), -10)],
        *[
            ("A", "VND", at(1), 0),
            ("D", "VND", at(7), 10),
            ("E", "VND", at(7, microseconds=1), 10),
        ],
        *[("F", "USD", at(), 10), ("G", "VND", at(microseconds=-1), 10)],
        *[("H", "EUR", at(), -3), ("😀", "EUR", at(), 3), ("Ａ", "EUR", at(), 3)],
    )
    assert sorted(collect_rows(internal_transfer_matching(spark, data_dir))) == [
        ("A", "VND", at(), 10, "D", at(7)),
        ("B", "VND", at(), 10, "A", at(1)),
        ("C", "VND", at(), 10, None, None),
        ("H", "EUR", at(), 3, "Ａ", at()),
    ]


@given(st.sets(st.tuples(st.integers(0, 12), st.booleans(), st.sampled_from("aab😀"))))
def test_assign_offers_matches_greedy_reference(entries):
    entries = sorted(entries)
    offer_indices = assign_offers(((False, *entry) for entry in entries), band=4)
    seekers, offers = (
        [e[::2] for e in entries if e[1] == is_offer] for is_offer in (False, True)
    )
    matched_offers = [
        (None, None) if index is None else entries[index][::2]
        for index in offer_indices
    ]
    assert [
        (e[::2], offer) for e, offer in zip(entries, matched_offers) if not e[1]
    ] == list(reference_greedy_matches(seekers, offers, 4))


@pytest.mark.parametrize("book", ["sample_book", "odd_book", "empty_book", "busy_book"])
def test_transfers_match_greedy_reference(spark, request, configure, book):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "100"})
    data_dir = request.getfixturevalue(book)
    balance_changes = defaultdict(lambda: ([], []))
    not_null_filter = "account_id || currency || balance IS NOT NULL"
    for (account, currency), history in load_posting_histories(
        data_dir, not_null_filter
    ).items():
        for (_, old), (time, new) in zip([(None, 0), *history], history):
            if new != old:
                balance_changes[currency, abs(new - old)][new > old].append(
                    (time, account)
                )
    expected = [
        (account, currency, time, amount, to_account, to_time)
        for (currency, amount), sides in balance_changes.items()
        for (time, account), (to_time, to_account) in reference_greedy_matches(
            *sides, timedelta(7)
        )
    ]
    assert to_multiset(internal_transfer_matching(spark, data_dir)) == to_multiset(
        expected
    )


def test_hot_key_is_split_without_changing_matches(spark, monkeypatch):
    rng = Random(12)
    max_group_sizes = []
    original_match_within = pairing._match_within
    entries = {
        (at(hours=rng.randrange(900)), rng.choice("HHHabcde"), rng.random() < 0.48)
        for _ in range(1500)
    }

    def spy_match_within(df, keys, band):
        max_group_sizes.append(df.groupBy(*keys).count().agg(F.max("count")).first()[0])
        return original_match_within(df, keys, band)

    monkeypatch.setattr(pairing, "_match_within", spy_match_within)
    df = spark.createDataFrame(
        [*entries], "time timestamp_ntz, party string, is_offer boolean"
    )
    matched_df = match_in_band(
        df.withColumn("key", lit(1)), ["key"], timedelta(10), 250
    )
    sides = (
        [entry[:2] for entry in entries if entry[2] == is_offer]
        for is_offer in (False, True)
    )
    expected = [
        (*seeker, *offer)
        for seeker, offer in reference_greedy_matches(*sides, timedelta(10))
    ]
    assert to_multiset(
        matched_df.select("time", "party", "to_time", "to_party")
    ) == to_multiset(expected)
    assert len(max_group_sizes) > 2 and max(max_group_sizes) < len(entries) / 3
