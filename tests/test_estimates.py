"""Tests that approximate aggregations stay within their documented error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date
from decimal import Decimal

import pytest

from depositlens import REPORT_RATES, open_tables
from depositlens.defaults import CLOSING_DATE
from depositlens.plans.book import holdings
from depositlens.plans.ledger.sketches import (
    approx_active_accounts,
    approx_busiest_accounts,
)
from depositlens.plans.report.distribution import PERCENTILES, approx_balance_quantiles
from tests.support.books import append_table_file, build_ledger_rows, write_dataset
from tests.support.comparing import collect_rows


@pytest.fixture(scope="module")
def crowded_book(tmp_path_factory):
    """One month with more accounts than the sketch capacity, a few near the reporting threshold."""
    accounts = [f"quiet {n}" for n in range(60_000)]
    accounts += [
        f"busy {row_count}"
        for row_count in (55, 62, 100, 127, 140, 2500)
        for _ in range(row_count)
    ]
    data_dir = write_dataset(tmp_path_factory.mktemp("crowded"), {})
    for file_index in range(3):
        rows = [
            (account, "VND", "2024-01-05", n)
            for n, account in enumerate(accounts[file_index::3])
        ]
        append_table_file(data_dir, "demand_ledger", build_ledger_rows(*rows))
    return data_dir


@pytest.fixture(params=["sample_book", "odd_book", "empty_book", "crowded_book"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def collect_account_months(spark, data_dir):
    rows = collect_rows(
        open_tables(spark, data_dir).ledger.select("account_id", "txn_ts").dropna()
    )
    return [(account, date(txn_ts.year, txn_ts.month, 1)) for account, txn_ts in rows]


def test_active_accounts_within_error_bound(spark, data_dir):
    accounts_by_period = defaultdict(set)
    for account, month in collect_account_months(spark, data_dir):
        accounts_by_period["month", month].add(account)
        accounts_by_period[
            "quarter", month.replace(month=(month.month - 1) // 3 * 3 + 1)
        ].add(account)
        accounts_by_period["year", month.replace(month=1)].add(account)
    estimates = {
        row[:2]: row[2] for row in collect_rows(approx_active_accounts(spark, data_dir))
    }
    assert estimates == pytest.approx(
        {key: len(ids) for key, ids in accounts_by_period.items()}, rel=0.03
    )


def test_busiest_accounts_within_error_bound(spark, data_dir):
    exact_counts = Counter(collect_account_months(spark, data_dir))
    monthly_counts = Counter(month for _, month in exact_counts.elements())
    actual = collect_rows(approx_busiest_accounts(spark, data_dir))

    heavy_hitters = {
        key
        for key, count in exact_counts.items()
        if count >= 0.002 * monthly_counts[key[1]]
    }
    assert heavy_hitters <= {(account, month) for month, account, _, _ in actual}
    for month, account, estimate, total in actual:
        assert total == monthly_counts[month]
        assert exact_counts[account, month] >= 0.001 * total
        assert abs(estimate - exact_counts[account, month]) <= 0.0005 * total


def test_balance_quantiles_within_rank_error_bound(spark, data_dir):
    holdings_df = holdings(open_tables(spark, data_dir), {"amount": CLOSING_DATE})
    converted_df = holdings_df.select(
        "product", REPORT_RATES.to_vnd("amount").alias("vnd")
    ).dropna()
    values = defaultdict(list)
    for product, value in sorted(collect_rows(converted_df)):
        values[product].append(value)
    actual = sorted(collect_rows(approx_balance_quantiles(spark, data_dir)))

    assert [row[:2] for row in actual] == [
        (product, p) for product in values for p in PERCENTILES
    ]
    assert actual == sorted(actual, key=lambda row: (row[0], row[3]))
    for product, percentile, count, value in actual:
        lower_rank = bisect_left(values[product], value)
        upper_rank = bisect_right(values[product], value)
        assert count == len(values[product])
        assert lower_rank < upper_rank
        assert lower_rank - 1 <= (percentile / 100 + 0.001) * count
        assert upper_rank + 1 >= (percentile / 100 - 0.001) * count


def test_quantiles_preserve_decimal_precision(spark, tmp_path):
    ledger_rows = build_ledger_rows(("A", "VND", "2024-01-01", "9999999999999999.97"))
    result_df = approx_balance_quantiles(
        spark, write_dataset(tmp_path, {"demand_ledger": ledger_rows})
    )
    assert (
        collect_rows(result_df.select("value_vnd"))
        == [(Decimal("9999999999999999.97"),)] * 6
    )
